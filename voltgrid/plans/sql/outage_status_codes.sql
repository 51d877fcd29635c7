-- Codes and descriptions of the outage status report, bound by header name.
WITH sel AS (
  SELECT file_name, line_no,
         list_transform(
           regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM report_lines
  WHERE contains(replace(upper(file_name), '#', '_'), 'NETWORK_OUTAGESTATUSCODE')
    AND suffix(replace(upper(file_name), '#', '_'), '.CSV')
), hdr AS (
  SELECT file_name,
         list_position(fields[5:], 'OUTAGESTATUSCODE') + 4 AS code_pos,
         list_position(fields[5:], 'DESCRIPTION') + 4 AS desc_pos
  FROM sel WHERE line_no = 2
)
SELECT s.fields[h.code_pos] AS OUTAGESTATUSCODE, s.fields[h.desc_pos] AS STATUS_DESCRIPTION
FROM sel s JOIN hdr h USING (file_name)
WHERE s.line_no <> 2 AND s.fields[1] = 'D'
