SELECT * FROM W WHERE p90_wait_days > 200
