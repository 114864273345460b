SELECT province_code, province_name,
       count(*) AS total_hospitals,
       sum(bed_count) AS total_beds,
       rratio(sum(bed_count), count(bed_count), 1) AS avg_beds_per_hospital,
       CAST(min(bed_count) AS INTEGER) AS smallest_hospital_beds,
       CAST(max(bed_count) AS INTEGER) AS largest_hospital_beds
FROM H
GROUP BY province_code, province_name
