-- Length filter, first 1,000 tokens, encoding, unknown-share filter, padding to 500.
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
seqs AS (
  SELECT user_id,
         list(CAST(sub_behavior AS VARCHAR) ORDER BY ts + behavior, CAST(sub_behavior AS VARCHAR)) AS tokens
  FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11
  GROUP BY user_id
),
heads AS (
  SELECT user_id, unnest(list_slice(tokens, 1, 1000)) AS token,
         generate_subscripts(list_slice(tokens, 1, 1000), 1) AS pos
  FROM seqs WHERE len(tokens) >= 5
),
encoded AS (
  SELECT h.user_id, list(coalesce(v.token_id, u.unk) ORDER BY h.pos) AS ids
  FROM heads h LEFT JOIN vocab v ON v.token = h.token,
       (SELECT token_id AS unk FROM vocab WHERE token = 'UNKNOWN') u
  GROUP BY h.user_id
)
SELECT user_id, list_reverse(list_resize(list_reverse(ids), 500, 0)) AS ids
FROM encoded, (SELECT token_id AS unk FROM vocab WHERE token = 'UNKNOWN') u
WHERE len(list_filter(ids, lambda x: x = u.unk)) / len(ids) <= 0.4
