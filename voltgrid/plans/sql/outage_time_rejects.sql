-- Outage data rows whose planned times are unusable, with the first reason that applies.
WITH parsed AS (
  SELECT OUTAGEID, SUBSTATIONID, STARTTIME, ENDTIME,
         CASE WHEN regexp_full_match(STARTTIME, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(STARTTIME, '%Y/%m/%d %H:%M:%S') END AS s0,
         CASE WHEN regexp_full_match(ENDTIME, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(ENDTIME, '%Y/%m/%d %H:%M:%S') END AS e0
  FROM outage_detail WHERE SETROWID = 'D'
), bounded AS (
  SELECT *, CASE WHEN year(s0) <= 2262 THEN s0 END AS s, CASE WHEN year(e0) <= 2262 THEN e0 END AS e
  FROM parsed
)
SELECT OUTAGEID, SUBSTATIONID, STARTTIME, ENDTIME,
       CASE WHEN s IS NULL THEN 'bad_start'
            WHEN e IS NULL THEN 'bad_end'
            ELSE 'ends_before_start_date' END AS reason
FROM bounded
WHERE s IS NULL OR e IS NULL OR CAST(e AS DATE) < CAST(s AS DATE)
