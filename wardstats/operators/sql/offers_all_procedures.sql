SELECT H.hospital_name, H.province_code, H.hospital_type, CAST(H.bed_count AS INTEGER) AS bed_count
FROM H
WHERE EXISTS (SELECT 1 FROM W JOIN P USING (procedure_id) WHERE W.hospital_id = H.hospital_id AND P.code = 'ORT-101')
  AND EXISTS (SELECT 1 FROM W JOIN P USING (procedure_id) WHERE W.hospital_id = H.hospital_id AND P.code = 'ORT-102')
