-- Every bank row paired with each distinct loan time of its user that it does not follow.
SELECT b.user_id, c.loan_ts, b.ts, b.txn_type, b.amount, b.is_salary
FROM bank_detail b
JOIN (SELECT DISTINCT user_id, loan_ts FROM loan_time) c ON b.user_id = c.user_id
WHERE b.ts <= c.loan_ts OR b.ts = 0
