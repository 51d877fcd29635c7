-- Every report file with dataset, archive month, extension check, role and line count.
WITH f AS (
  SELECT file_name, count(*) AS line_count FROM report_lines GROUP BY file_name
), parts AS (
  SELECT *, CASE WHEN len(string_split(file_name, '#')) >= 3 THEN string_split(file_name, '#')[2] END AS dataset,
         regexp_extract(file_name, '^[^#]*#[^#]*#[^#]*#(\d{6})', 1) AS digits,
         replace(upper(file_name), '#', '_') AS norm
  FROM f
)
SELECT file_name, dataset,
       CASE WHEN digits <> '' THEN CAST(try_strptime(digits || '01', '%Y%m%d') AS DATE) END AS archive_month,
       (suffix(file_name, '.csv') OR suffix(file_name, '.CSV')) AS is_csv,
       CASE WHEN contains(norm, 'NETWORK_OUTAGESTATUSCODE') THEN 'outage_status'
            WHEN contains(norm, 'NETWORK_OUTAGEDETAIL') THEN 'outage_detail'
            WHEN dataset IN ('DISPATCHPRICE', 'DISPATCHREGIONSUM', 'TRADINGPRICE') THEN 'market'
            ELSE 'other' END AS role,
       line_count
FROM parts
