-- The bank block as entries shifted to indices 100-114, counts as doubles.
WITH cut AS (SELECT DISTINCT user_id, loan_ts FROM loan_time),
profile AS (
  SELECT user_id, attr_1, attr_2, attr_3, attr_4, attr_5 FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY attr_1, attr_2, attr_3, attr_4, attr_5) AS rn
    FROM user_info
    WHERE attr_1 IS NOT NULL AND attr_2 IS NOT NULL AND attr_3 IS NOT NULL AND attr_4 IS NOT NULL AND attr_5 IS NOT NULL
  ) WHERE rn = 1
),
bank_rows AS (
  SELECT b.user_id, c.loan_ts, b.amount,
         CASE WHEN b.is_salary = 1 THEN 0
              WHEN b.is_salary = 0 AND b.txn_type = 0 THEN 1
              WHEN b.is_salary = 0 AND b.txn_type = 1 THEN 2 END AS seg
  FROM bank_detail b JOIN cut c ON b.user_id = c.user_id
  WHERE (b.ts <= c.loan_ts OR b.ts = 0)
    AND b.txn_type IS NOT NULL AND b.amount IS NOT NULL AND b.is_salary IS NOT NULL
),
bank_keys AS (SELECT DISTINCT user_id, loan_ts FROM bank_rows),
bank_stats AS (
  SELECT k.user_id, k.loan_ts, s.seg,
         coalesce(sum(r.amount), 0.0) AS s_sum, CAST(count(r.amount) AS DOUBLE) AS s_count,
         coalesce(avg(r.amount), 0.0) AS s_mean, coalesce(var_pop(r.amount), 0.0) AS s_var,
         coalesce(stddev_pop(r.amount), 0.0) AS s_std
  FROM bank_keys k CROSS JOIN (VALUES (0), (1), (2)) s(seg)
  LEFT JOIN bank_rows r ON r.user_id = k.user_id AND r.loan_ts = k.loan_ts AND r.seg = s.seg
  GROUP BY k.user_id, k.loan_ts, s.seg
)
SELECT user_id, loan_ts,
       list({'index': CAST(100 + 5 * seg + j AS INTEGER), 'value': val} ORDER BY 100 + 5 * seg + j) AS entries
FROM bank_stats, LATERAL (SELECT unnest([0, 1, 2, 3, 4]) AS j, unnest([s_sum, s_count, s_mean, s_var, s_std]) AS val)
GROUP BY user_id, loan_ts
