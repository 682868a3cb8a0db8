-- Population moments of amounts per user and transaction type, zeros for empty groups.
SELECT user_id, txn_type, count(amount) AS n,
       coalesce(avg(amount), 0.0) AS mean,
       coalesce(var_pop(amount), 0.0) AS variance,
       coalesce(stddev_pop(amount), 0.0) AS std
FROM bank_detail
WHERE txn_type IS NOT NULL
GROUP BY user_id, txn_type
