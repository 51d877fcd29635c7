-- Market report files the daily jobs cannot read, with the reason and first bad line.
WITH sel AS (
  SELECT file_name, line_no,
         len(regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS n_fields
  FROM report_lines
  WHERE (contains(file_name, '#DISPATCHPRICE#') OR contains(file_name, '#DISPATCHREGIONSUM#')
         OR contains(file_name, '#TRADINGPRICE#'))
    AND (suffix(file_name, '.csv') OR suffix(file_name, '.CSV'))
), files AS (
  SELECT file_name, max(n_fields) FILTER (WHERE line_no = 2) AS n_header FROM sel GROUP BY file_name
), bad AS (
  SELECT f.file_name, f.n_header,
         min(s.line_no) FILTER (WHERE s.line_no > 2 AND s.n_fields > f.n_header) AS bad_line_no
  FROM files f JOIN sel s USING (file_name) GROUP BY f.file_name, f.n_header
)
SELECT file_name, split_part(file_name, '#', 2) AS feed,
       CASE WHEN n_header IS NULL THEN 'no_header' ELSE 'too_many_fields' END AS reason,
       CASE WHEN n_header IS NULL THEN NULL ELSE bad_line_no END AS bad_line_no
FROM bad
WHERE n_header IS NULL OR bad_line_no IS NOT NULL
