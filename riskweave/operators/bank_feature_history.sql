WITH rows AS (
  SELECT user_id, ts, amount, is_salary, txn_type,
         CASE WHEN is_salary = 1 THEN 'salary' WHEN is_salary = 0 AND txn_type = 0 THEN 'income'
              WHEN is_salary = 0 AND txn_type = 1 THEN 'spend' END AS segment
  FROM pooled_bank_detail
  WHERE txn_type IS NOT NULL AND amount IS NOT NULL AND is_salary IS NOT NULL
),
times AS (
  SELECT user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to
  FROM (SELECT DISTINCT user_id, ts FROM rows)
),
-- A growing window per user and segment, read off at the last row of each time.
grown AS (
  SELECT t.user_id, t.valid_from, t.valid_to, s.segment,
         sum(r.amount) FILTER (r.segment = s.segment) OVER w AS total,
         count(r.amount) FILTER (r.segment = s.segment) OVER w AS n,
         avg(r.amount) FILTER (r.segment = s.segment) OVER w AS mean,
         var_pop(r.amount) FILTER (r.segment = s.segment) OVER w AS var,
         row_number() OVER (PARTITION BY t.user_id, s.segment, t.valid_from) AS k
  FROM times t JOIN rows r ON r.user_id = t.user_id AND r.ts = t.valid_from
  CROSS JOIN (VALUES ('salary'), ('income'), ('spend')) s(segment)
  WINDOW w AS (PARTITION BY t.user_id, s.segment ORDER BY t.valid_from RANGE UNBOUNDED PRECEDING)
)
SELECT user_id, valid_from, any_value(valid_to) AS valid_to,
  coalesce(max(total) FILTER (segment = 'salary'), 0) AS salary_sum, max(n) FILTER (segment = 'salary') AS salary_count,
  coalesce(max(mean) FILTER (segment = 'salary'), 0) AS salary_mean, coalesce(max(var) FILTER (segment = 'salary'), 0) AS salary_var,
  coalesce(sqrt(max(var) FILTER (segment = 'salary')), 0) AS salary_std,
  coalesce(max(total) FILTER (segment = 'income'), 0) AS income_sum, max(n) FILTER (segment = 'income') AS income_count,
  coalesce(max(mean) FILTER (segment = 'income'), 0) AS income_mean, coalesce(max(var) FILTER (segment = 'income'), 0) AS income_var,
  coalesce(sqrt(max(var) FILTER (segment = 'income')), 0) AS income_std,
  coalesce(max(total) FILTER (segment = 'spend'), 0) AS spend_sum, max(n) FILTER (segment = 'spend') AS spend_count,
  coalesce(max(mean) FILTER (segment = 'spend'), 0) AS spend_mean, coalesce(max(var) FILTER (segment = 'spend'), 0) AS spend_var,
  coalesce(sqrt(max(var) FILTER (segment = 'spend')), 0) AS spend_std
FROM grown WHERE k = 1 GROUP BY user_id, valid_from
