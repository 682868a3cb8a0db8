-- Distinct valid labelled users in seeded MD5 order, numbered from 1.
WITH labels AS (SELECT DISTINCT user_id, label FROM overdue_labels WHERE label IN (0, 1))
SELECT user_id, label, row_number() OVER (ORDER BY md5('7:' || user_id), user_id, label) AS position FROM labels
