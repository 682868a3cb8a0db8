-- First three quarters of the seeded order train, the rest test.
WITH labels AS (SELECT DISTINCT user_id, label FROM overdue_labels WHERE label IN (0, 1)),
ordered AS (SELECT user_id, label, row_number() OVER (ORDER BY md5('7:' || user_id), user_id, label) AS position FROM labels)
SELECT user_id, label, CASE WHEN position <= 3 * (count(*) OVER () // 4) THEN 'train' ELSE 'test' END AS split FROM ordered
