-- Study-period outage data rows with a usable substation id and parsed planned times.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(STARTTIME, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(STARTTIME, '%Y/%m/%d %H:%M:%S') END AS s0,
         CASE WHEN regexp_full_match(ENDTIME, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(ENDTIME, '%Y/%m/%d %H:%M:%S') END AS e0
  FROM outage_detail WHERE SETROWID = 'D'
)
SELECT OUTAGEID, SUBSTATIONID, EQUIPMENTTYPE, EQUIPMENTID,
       CASE WHEN year(s0) <= 2262 THEN s0 END AS STARTTIME,
       CASE WHEN year(e0) <= 2262 THEN e0 END AS ENDTIME,
       OUTAGESTATUSCODE, SUBMITREASON, REASON, ISSECONDARY, ELEMENTID
FROM parsed
WHERE s0 BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  AND SUBSTATIONID IS NOT NULL AND regexp_matches(SUBSTATIONID, '\S')
