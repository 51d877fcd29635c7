-- Each weather file's study city, region, metric, use flag, counts and date span.
WITH f AS (
  SELECT file_name, lower(file_name) AS n, count(*) AS n_rows,
         count(*) FILTER (WHERE value IS NULL) AS n_null_values,
         min(try_cast(make_date(year, month, day) AS DATE)) AS first_date,
         max(try_cast(make_date(year, month, day) AS DATE)) AS last_date
  FROM weather_daily GROUP BY file_name
), c AS (
  SELECT *,
    CASE WHEN contains(n, 'brisbane') THEN 'brisbane' WHEN contains(n, 'sydney') THEN 'sydney'
         WHEN contains(n, 'melbourne') THEN 'melbourne' WHEN contains(n, 'adelaide') THEN 'adelaide'
         WHEN contains(n, 'hobart') THEN 'hobart' END AS city,
    CASE WHEN contains(n, 'mintemp') THEN 'minTemp' WHEN contains(n, 'maxtemp') THEN 'maxTemp'
         WHEN contains(n, 'rainfall') THEN 'rainfall' END AS metric
  FROM f
)
SELECT file_name, city, metric,
       CASE city WHEN 'brisbane' THEN 'QLD1' WHEN 'sydney' THEN 'NSW1' WHEN 'adelaide' THEN 'SA1'
                 WHEN 'melbourne' THEN 'VIC1' WHEN 'hobart' THEN 'TAS1' END AS RegionID,
       (city IS NOT NULL AND metric IS NOT NULL AND suffix(n, '.csv')) AS used,
       n_rows, n_null_values, first_date, last_date
FROM c
