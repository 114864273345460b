SELECT hospital_type, urban_rural,
       count(*) AS hospital_count,
       rratio(sum(bed_count), count(bed_count), 1) AS avg_beds,
       rratio(100 * count(*), (SELECT count(*) FROM H), 10) AS pct_of_total
FROM H
GROUP BY hospital_type, urban_rural
