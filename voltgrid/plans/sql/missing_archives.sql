-- Expected monthly archives of the six market datasets with no report file yet.
WITH grid AS (
  SELECT d.dataset, CAST(m.month AS DATE) AS month, strftime(m.month, '%Y%m') AS yyyymm
  FROM (SELECT unnest(['DISPATCHPRICE', 'DISPATCHREGIONSUM', 'PREDISPATCHPRICE',
                       'PREDISPATCHPRICESENSITIVITIE', 'PREDISPATCHREGIONSUM', 'TRADINGPRICE']) AS dataset) d,
       (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2024-07-01', INTERVAL 1 MONTH)) AS month) m
), present AS (
  SELECT DISTINCT split_part(file_name, '#', 2) AS dataset,
         regexp_extract(file_name, '^[^#]*#[^#]*#[^#]*#(\d{6})', 1) AS yyyymm
  FROM report_lines
  WHERE (suffix(file_name, '.csv') OR suffix(file_name, '.CSV'))
)
SELECT g.dataset, g.month,
       'PUBLIC_DVD_' || g.dataset ||
       CASE WHEN g.dataset IN ('PREDISPATCHPRICE', 'PREDISPATCHPRICESENSITIVITIE', 'PREDISPATCHREGIONSUM')
            THEN '_D_' ELSE '_' END || g.yyyymm || '010000.zip' AS archive_name
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.dataset = g.dataset AND p.yyyymm = g.yyyymm)
