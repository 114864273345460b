SELECT H.hospital_name FROM H
WHERE EXISTS (SELECT 1 FROM W WHERE W.hospital_id = H.hospital_id AND W.p90_wait_days > 300)
