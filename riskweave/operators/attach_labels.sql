-- Behaviour sequences inner-joined with distinct valid labels.
WITH seqs AS (
  SELECT user_id,
         list(CAST(sub_behavior AS VARCHAR) ORDER BY ts + behavior, CAST(sub_behavior AS VARCHAR)) AS tokens
  FROM browse_history WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11
  GROUP BY user_id
), labels AS (SELECT DISTINCT user_id, label FROM overdue_labels WHERE label IN (0, 1))
SELECT s.user_id, l.label, s.tokens FROM seqs s JOIN labels l ON s.user_id = l.user_id
