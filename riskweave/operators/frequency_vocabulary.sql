-- Tokens seen at least five times, with occurrence counts.
SELECT CAST(sub_behavior AS VARCHAR) AS token, count(*) AS count FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11 GROUP BY 1 HAVING count(*) >= 5
