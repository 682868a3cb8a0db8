-- Bank block per user and loan over valid transactions up to the loan time.
WITH cut AS (SELECT DISTINCT user_id, loan_ts FROM loan_time),
rows AS (
  SELECT b.user_id, c.loan_ts, b.amount,
         CASE WHEN b.is_salary = 1 THEN 'salary'
              WHEN b.is_salary = 0 AND b.txn_type = 0 THEN 'income'
              WHEN b.is_salary = 0 AND b.txn_type = 1 THEN 'spend' END AS seg
  FROM bank_detail b JOIN cut c ON b.user_id = c.user_id
  WHERE (b.ts <= c.loan_ts OR b.ts = 0)
    AND b.txn_type IS NOT NULL AND b.amount IS NOT NULL AND b.is_salary IS NOT NULL
)
SELECT user_id, loan_ts,
  coalesce(sum(amount) FILTER (WHERE seg = 'salary'), 0.0) AS salary_sum,
  count(amount) FILTER (WHERE seg = 'salary') AS salary_count,
  coalesce(avg(amount) FILTER (WHERE seg = 'salary'), 0.0) AS salary_mean,
  coalesce(var_pop(amount) FILTER (WHERE seg = 'salary'), 0.0) AS salary_var,
  coalesce(stddev_pop(amount) FILTER (WHERE seg = 'salary'), 0.0) AS salary_std,
  coalesce(sum(amount) FILTER (WHERE seg = 'income'), 0.0) AS income_sum,
  count(amount) FILTER (WHERE seg = 'income') AS income_count,
  coalesce(avg(amount) FILTER (WHERE seg = 'income'), 0.0) AS income_mean,
  coalesce(var_pop(amount) FILTER (WHERE seg = 'income'), 0.0) AS income_var,
  coalesce(stddev_pop(amount) FILTER (WHERE seg = 'income'), 0.0) AS income_std,
  coalesce(sum(amount) FILTER (WHERE seg = 'spend'), 0.0) AS spend_sum,
  count(amount) FILTER (WHERE seg = 'spend') AS spend_count,
  coalesce(avg(amount) FILTER (WHERE seg = 'spend'), 0.0) AS spend_mean,
  coalesce(var_pop(amount) FILTER (WHERE seg = 'spend'), 0.0) AS spend_var,
  coalesce(stddev_pop(amount) FILTER (WHERE seg = 'spend'), 0.0) AS spend_std
FROM rows
GROUP BY user_id, loan_ts
