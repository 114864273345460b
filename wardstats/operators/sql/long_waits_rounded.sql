SELECT * FROM W WHERE round(p90_wait_days, 0) > 200
