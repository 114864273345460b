SELECT * FROM W WHERE hospital_id IN (SELECT hospital_id FROM H WHERE urban_rural = 'Rural')
