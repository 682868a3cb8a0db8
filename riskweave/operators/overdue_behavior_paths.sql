WITH labels AS (SELECT DISTINCT user_id, label FROM overdue_labels WHERE label IN (0, 1)),
times AS (
  SELECT user_id, behavior, min(ts) AS first, max(ts) AS last FROM browse_history
  WHERE ts > 0 AND behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11 GROUP BY ALL
)
SELECT a.behavior AS first_behavior, b.behavior AS later_behavior, count(*) AS users,
       count(*) FILTER (label = 1) AS overdue_users, count(*) FILTER (label = 1) / count(*) AS overdue_rate
FROM times a JOIN times b ON a.user_id = b.user_id AND a.first < b.last JOIN labels l ON l.user_id = a.user_id
GROUP BY ALL
