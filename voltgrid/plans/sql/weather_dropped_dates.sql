-- Study-period dates a city loses because some but not all of its three files hold them.
WITH r AS (
  SELECT regexp_extract(lower(file_name), '^([a-z]+)_(mintemp|maxtemp|rainfall)\.csv$', 1) AS city,
         regexp_extract(lower(file_name), '^([a-z]+)_(mintemp|maxtemp|rainfall)\.csv$', 2) AS metric,
         make_date(year, month, day) AS Date
  FROM weather_daily
), s AS (
  SELECT city, Date, bool_or(metric = 'mintemp') AS has_min, bool_or(metric = 'maxtemp') AS has_max,
         bool_or(metric = 'rainfall') AS has_rain
  FROM r
  WHERE city IN ('brisbane', 'sydney', 'melbourne', 'adelaide', 'hobart')
    AND Date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'
  GROUP BY city, Date
)
SELECT city, Date, has_min, has_max, has_rain FROM s WHERE NOT (has_min AND has_max AND has_rain)
