SELECT * FROM W
