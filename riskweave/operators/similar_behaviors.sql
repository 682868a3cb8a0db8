WITH valid AS (SELECT * FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11),
kept AS (SELECT behavior FROM valid GROUP BY behavior HAVING count(*) >= 5),
placed AS (
  SELECT user_id, behavior, row_number() OVER (PARTITION BY user_id ORDER BY ts + behavior, sub_behavior::VARCHAR, behavior) AS at
  FROM valid JOIN kept USING (behavior)
),
near AS (
  SELECT x.behavior AS a, y.behavior AS b, count(*) AS n
  FROM placed x CROSS JOIN (VALUES (-5), (-4), (-3), (-2), (-1), (1), (2), (3), (4), (5)) d(step)
  JOIN placed y ON y.user_id = x.user_id AND y.at = x.at + d.step GROUP BY ALL
),
sums AS (SELECT a, sum(n) AS n FROM near GROUP BY a),
weights AS (
  SELECT near.a, near.b, greatest(0, ln(near.n * (SELECT sum(n) FROM near) / (x.n * y.n))) AS w
  FROM near JOIN sums x ON x.a = near.a JOIN sums y ON y.a = near.b
),
lengths AS (SELECT a, sqrt(sum(w * w)) AS length FROM weights GROUP BY a),
products AS (SELECT x.a, y.a AS b, sum(x.w * y.w) AS dot FROM weights x JOIN weights y ON x.b = y.b AND x.a < y.a GROUP BY ALL)
SELECT k.behavior AS behavior_a, o.behavior AS behavior_b, coalesce(dot / nullif(x.length * y.length, 0), 0) AS similarity
FROM kept k JOIN kept o ON k.behavior < o.behavior
LEFT JOIN products p ON p.a = k.behavior AND p.b = o.behavior
LEFT JOIN lengths x ON x.a = k.behavior LEFT JOIN lengths y ON y.a = o.behavior
