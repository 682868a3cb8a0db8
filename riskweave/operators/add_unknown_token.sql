-- Frequent tokens plus the UNKNOWN sentinel exactly once.
WITH freq AS (SELECT CAST(sub_behavior AS VARCHAR) AS token, count(*) AS count FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11 GROUP BY 1 HAVING count(*) >= 5)
SELECT token, count FROM freq
UNION ALL
SELECT 'UNKNOWN', CAST(1 AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM freq WHERE token = 'UNKNOWN')
