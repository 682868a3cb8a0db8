-- Total, valid and quarantined rows of each credit-risk input.
SELECT 'user_info' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE attr_1 IS NOT NULL AND attr_2 IS NOT NULL AND attr_3 IS NOT NULL AND attr_4 IS NOT NULL AND attr_5 IS NOT NULL) AS valid_rows,
       count(*) FILTER (WHERE NOT (attr_1 IS NOT NULL AND attr_2 IS NOT NULL AND attr_3 IS NOT NULL AND attr_4 IS NOT NULL AND attr_5 IS NOT NULL)) AS quarantined_rows
FROM user_info
UNION ALL
SELECT 'loan_time', count(*), count(*), CAST(0 AS BIGINT) FROM loan_time
UNION ALL
SELECT 'overdue_labels', count(*), count(*) FILTER (WHERE label IN (0, 1)),
       count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) FROM overdue_labels
UNION ALL
SELECT 'bank_detail', count(*),
       count(*) FILTER (WHERE txn_type IS NOT NULL AND amount IS NOT NULL AND is_salary IS NOT NULL),
       count(*) FILTER (WHERE NOT (txn_type IS NOT NULL AND amount IS NOT NULL AND is_salary IS NOT NULL)) FROM bank_detail
UNION ALL
SELECT 'browse_history', count(*),
       count(*) FILTER (WHERE behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11),
       count(*) FILTER (WHERE NOT coalesce(behavior BETWEEN 0 AND 299 AND sub_behavior BETWEEN 0 AND 11, false)) FROM browse_history
UNION ALL
SELECT 'bill_detail', count(*), count(*) FILTER (WHERE status IS NOT NULL AND prev_bill_amount IS NOT NULL AND prev_repayment IS NOT NULL AND credit_limit IS NOT NULL AND balance IS NOT NULL AND min_payment IS NOT NULL AND purchase_count IS NOT NULL AND bill_amount IS NOT NULL AND adjustment IS NOT NULL AND revolving_interest IS NOT NULL AND available_amount IS NOT NULL AND cash_advance_limit IS NOT NULL),
       count(*) FILTER (WHERE NOT (status IS NOT NULL AND prev_bill_amount IS NOT NULL AND prev_repayment IS NOT NULL AND credit_limit IS NOT NULL AND balance IS NOT NULL AND min_payment IS NOT NULL AND purchase_count IS NOT NULL AND bill_amount IS NOT NULL AND adjustment IS NOT NULL AND revolving_interest IS NOT NULL AND available_amount IS NOT NULL AND cash_advance_limit IS NOT NULL)) FROM bill_detail
