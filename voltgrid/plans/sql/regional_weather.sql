-- Aligned daily weather per study city, gaps filled linearly by row position, with its region.
WITH r AS (
  SELECT regexp_extract(lower(file_name), '^([a-z]+)_(mintemp|maxtemp|rainfall)\.csv$', 1) AS city,
         regexp_extract(lower(file_name), '^([a-z]+)_(mintemp|maxtemp|rainfall)\.csv$', 2) AS metric,
         make_date(year, month, day) AS Date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM weather_daily
), a AS (
  SELECT city, Date,
         max(value) FILTER (WHERE metric = 'mintemp') AS MinTemp,
         max(value) FILTER (WHERE metric = 'maxtemp') AS MaxTemp,
         max(value) FILTER (WHERE metric = 'rainfall') AS Rainfall,
         bool_or(metric = 'mintemp') AND bool_or(metric = 'maxtemp') AND bool_or(metric = 'rainfall') AS complete
  FROM r
  WHERE city IN ('brisbane', 'sydney', 'melbourne', 'adelaide', 'hobart')
    AND Date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'
  GROUP BY city, Date
), p AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY Date) AS pos FROM a WHERE complete
), w AS (
  SELECT *,
    last_value(MinTemp IGNORE NULLS) OVER past AS min_pv,
    last_value(CASE WHEN MinTemp IS NOT NULL THEN pos END IGNORE NULLS) OVER past AS min_pp,
    first_value(MinTemp IGNORE NULLS) OVER ahead AS min_nv,
    first_value(CASE WHEN MinTemp IS NOT NULL THEN pos END IGNORE NULLS) OVER ahead AS min_np,
    last_value(MaxTemp IGNORE NULLS) OVER past AS max_pv,
    last_value(CASE WHEN MaxTemp IS NOT NULL THEN pos END IGNORE NULLS) OVER past AS max_pp,
    first_value(MaxTemp IGNORE NULLS) OVER ahead AS max_nv,
    first_value(CASE WHEN MaxTemp IS NOT NULL THEN pos END IGNORE NULLS) OVER ahead AS max_np,
    last_value(Rainfall IGNORE NULLS) OVER past AS rain_pv,
    last_value(CASE WHEN Rainfall IS NOT NULL THEN pos END IGNORE NULLS) OVER past AS rain_pp,
    first_value(Rainfall IGNORE NULLS) OVER ahead AS rain_nv,
    first_value(CASE WHEN Rainfall IS NOT NULL THEN pos END IGNORE NULLS) OVER ahead AS rain_np
  FROM p
  WINDOW past AS (PARTITION BY city ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         ahead AS (PARTITION BY city ORDER BY Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT Date,
  CASE WHEN MinTemp IS NOT NULL THEN MinTemp
       WHEN min_pp IS NOT NULL AND min_np IS NOT NULL THEN min_pv + (min_nv - min_pv) * (pos - min_pp) / (min_np - min_pp)
       WHEN min_pp IS NOT NULL THEN min_pv END AS MinTemp,
  CASE WHEN MaxTemp IS NOT NULL THEN MaxTemp
       WHEN max_pp IS NOT NULL AND max_np IS NOT NULL THEN max_pv + (max_nv - max_pv) * (pos - max_pp) / (max_np - max_pp)
       WHEN max_pp IS NOT NULL THEN max_pv END AS MaxTemp,
  CASE WHEN Rainfall IS NOT NULL THEN Rainfall
       WHEN rain_pp IS NOT NULL AND rain_np IS NOT NULL THEN rain_pv + (rain_nv - rain_pv) * (pos - rain_pp) / (rain_np - rain_pp)
       WHEN rain_pp IS NOT NULL THEN rain_pv END AS Rainfall,
  CASE city WHEN 'brisbane' THEN 'QLD1' WHEN 'sydney' THEN 'NSW1' WHEN 'adelaide' THEN 'SA1'
            WHEN 'melbourne' THEN 'VIC1' WHEN 'hobart' THEN 'TAS1' END AS RegionID
FROM w
