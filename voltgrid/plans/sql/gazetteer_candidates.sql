-- Market-state stations, one per normalised name (smallest feature_id), with their region.
WITH keyed AS (
  SELECT regexp_replace(lower(coalesce(name, '')), '[^a-z0-9]', '', 'g') AS clean_name,
         feature_id, name, state
  FROM substation_gazetteer
  WHERE state IN ('Queensland', 'New South Wales', 'South Australia', 'Victoria', 'Tasmania')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY clean_name ORDER BY feature_id) AS rn FROM keyed
)
SELECT clean_name, feature_id, name, state,
       CASE state WHEN 'Queensland' THEN 'QLD1' WHEN 'New South Wales' THEN 'NSW1'
                  WHEN 'South Australia' THEN 'SA1' WHEN 'Victoria' THEN 'VIC1'
                  WHEN 'Tasmania' THEN 'TAS1' END AS RegionID
FROM ranked WHERE rn = 1
