SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key,
       CAST(d AS DATE) AS full_date,
       year(d)::INT AS year,
       month(d)::INT AS month,
       rpad(strftime(d, '%B'), 9, ' ') AS month_name,
       day(d)::INT AS day,
       quarter(d)::INT AS quarter,
       dayofweek(d)::INT AS day_of_week,
       rpad(strftime(d, '%A'), 9, ' ') AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend,
       weekofyear(d)::INT AS week_of_year
FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2028-12-31', INTERVAL 1 DAY) AS t(d)
