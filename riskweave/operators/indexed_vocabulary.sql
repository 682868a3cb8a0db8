-- Vocabulary with id 0 for padding and 1.. by count descending, then token.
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
)
SELECT token, count, token_id FROM vocab
