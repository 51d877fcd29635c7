-- Distinct substation ids of the cleaned outages, exactly as written.
SELECT DISTINCT SUBSTATIONID
FROM outage_detail
WHERE SETROWID = 'D'
  AND regexp_full_match(STARTTIME, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(STARTTIME, '%Y/%m/%d %H:%M:%S')
      BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  AND SUBSTATIONID IS NOT NULL AND regexp_matches(SUBSTATIONID, '\S')
