SELECT * FROM W WHERE period_id IN (SELECT period_id FROM T WHERE is_covid_period)
