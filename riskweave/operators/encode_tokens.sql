-- Each behaviour sequence as vocabulary ids, unknown tokens as the sentinel's id.
WITH freq AS (SELECT CAST(sub_behavior AS VARCHAR) AS token, count(*) AS count FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11 GROUP BY 1 HAVING count(*) >= 5),
vocab0 AS (
  SELECT token, count FROM freq
  UNION ALL
  SELECT 'UNKNOWN', CAST(1 AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM freq WHERE token = 'UNKNOWN')
),
vocab AS (
  SELECT token, count, CAST(row_number() OVER (ORDER BY count DESC, token) AS INTEGER) AS token_id
  FROM vocab0 WHERE token <> '<pad>'
  UNION ALL
  SELECT '<pad>', CAST(0 AS BIGINT), 0
),
encoded AS (
  SELECT b.user_id,
         list(coalesce(v.token_id, (SELECT token_id FROM vocab WHERE token = 'UNKNOWN'))
              ORDER BY b.ts + b.behavior, CAST(b.sub_behavior AS VARCHAR)) AS ids
  FROM browse_history b LEFT JOIN vocab v ON v.token = CAST(b.sub_behavior AS VARCHAR)
  WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11
  GROUP BY b.user_id
)
SELECT user_id, ids FROM encoded
