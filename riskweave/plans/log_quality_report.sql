-- Repeats, unknown times, post-loan events and unmatched users of the three event logs.
WITH loans AS (SELECT user_id, max(loan_ts) AS max_loan FROM loan_time GROUP BY user_id),
profiles AS (SELECT DISTINCT user_id FROM user_info)
SELECT 'bank_detail' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_detail)) AS repeated_rows,
       count(*) FILTER (WHERE e.ts = 0) AS unknown_ts_rows,
       count(*) FILTER (WHERE e.ts > 0 AND l.max_loan IS NOT NULL AND e.ts > l.max_loan) AS after_cutoff_rows,
       count(*) FILTER (WHERE l.max_loan IS NULL) AS no_loan_rows,
       count(*) FILTER (WHERE p.user_id IS NULL) AS no_profile_rows
FROM bank_detail e
LEFT JOIN loans l ON l.user_id = e.user_id
LEFT JOIN profiles p ON p.user_id = e.user_id
UNION ALL
SELECT 'browse_history' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM browse_history)) AS repeated_rows,
       count(*) FILTER (WHERE e.ts = 0) AS unknown_ts_rows,
       count(*) FILTER (WHERE e.ts > 0 AND l.max_loan IS NOT NULL AND e.ts > l.max_loan) AS after_cutoff_rows,
       count(*) FILTER (WHERE l.max_loan IS NULL) AS no_loan_rows,
       count(*) FILTER (WHERE p.user_id IS NULL) AS no_profile_rows
FROM browse_history e
LEFT JOIN loans l ON l.user_id = e.user_id
LEFT JOIN profiles p ON p.user_id = e.user_id
UNION ALL
SELECT 'bill_detail' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bill_detail)) AS repeated_rows,
       count(*) FILTER (WHERE e.ts = 0) AS unknown_ts_rows,
       count(*) FILTER (WHERE e.ts > 0 AND l.max_loan IS NOT NULL AND e.ts > l.max_loan) AS after_cutoff_rows,
       count(*) FILTER (WHERE l.max_loan IS NULL) AS no_loan_rows,
       count(*) FILTER (WHERE p.user_id IS NULL) AS no_profile_rows
FROM bill_detail e
LEFT JOIN loans l ON l.user_id = e.user_id
LEFT JOIN profiles p ON p.user_id = e.user_id
