-- Distinct tokens of all behaviour sequences.
SELECT DISTINCT CAST(sub_behavior AS VARCHAR) AS token FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11
