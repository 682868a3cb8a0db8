-- Exact counts; the sketches count exactly too, as there are fewer codes than they follow.
WITH events AS (
  SELECT ts // 86400 AS day, behavior * 12 + sub_behavior AS code FROM browse_history
  WHERE ts > 0 AND behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11
),
counts AS (SELECT day, code, count(*) AS n FROM events GROUP BY ALL),
windows AS (
  SELECT d.day, c.code, sum(c.n) AS n FROM (SELECT DISTINCT day FROM events) d
  JOIN counts c ON c.day BETWEEN d.day - 29 AND d.day GROUP BY ALL
)
SELECT day, code, n::BIGINT AS count, total::BIGINT AS events
FROM (SELECT *, sum(n) OVER (PARTITION BY day) AS total FROM windows) WHERE n >= 0.005 * total
