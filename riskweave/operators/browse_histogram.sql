-- Per user and loan: counts of valid browse events before the cutoff by slot (product of the two codes).
WITH cut AS (SELECT DISTINCT user_id, loan_ts FROM loan_time),
valid AS (
  SELECT user_id, ts, CAST(behavior * sub_behavior AS INTEGER) AS idx
  FROM browse_history
  WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11
),
counts AS (
  SELECT v.user_id, c.loan_ts, v.idx,
         count(*) FILTER (WHERE v.ts <= c.loan_ts OR v.ts = 0) AS n
  FROM valid v JOIN cut c ON v.user_id = c.user_id
  GROUP BY v.user_id, c.loan_ts, v.idx
)
SELECT user_id, loan_ts,
       coalesce(list({'index': idx, 'count': n} ORDER BY idx) FILTER (WHERE n > 0), []) AS histogram
FROM counts
GROUP BY user_id, loan_ts
