-- Sparse 115-wide feature vector per user and loan, with markers for missing blocks.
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
),
bills AS (
  SELECT b.*, c.loan_ts AS cut_ts FROM bill_detail b JOIN cut c ON b.user_id = c.user_id
  WHERE (b.ts <= c.loan_ts OR b.ts = 0) AND b.status IS NOT NULL AND b.prev_bill_amount IS NOT NULL AND b.prev_repayment IS NOT NULL AND b.credit_limit IS NOT NULL AND b.balance IS NOT NULL AND b.min_payment IS NOT NULL AND b.purchase_count IS NOT NULL AND b.bill_amount IS NOT NULL AND b.adjustment IS NOT NULL AND b.revolving_interest IS NOT NULL AND b.available_amount IS NOT NULL AND b.cash_advance_limit IS NOT NULL
),
bill_keys AS (
  SELECT user_id, cut_ts AS loan_ts, count(*) AS bill_count, count(DISTINCT bank_id) AS bank_count
  FROM bills GROUP BY user_id, cut_ts
),
measures(name, m) AS (VALUES ('prev_bill_amount', 1), ('prev_repayment', 2), ('credit_limit', 3), ('balance', 4), ('min_payment', 5), ('purchase_count', 6), ('bill_amount', 7), ('adjustment', 8), ('revolving_interest', 9), ('available_amount', 10), ('cash_advance_limit', 11)),
bill_long AS (
  UNPIVOT (SELECT user_id, cut_ts AS loan_ts, status, prev_bill_amount, prev_repayment, credit_limit, balance, min_payment, purchase_count, bill_amount, adjustment, revolving_interest, available_amount, cash_advance_limit FROM bills)
  ON prev_bill_amount, prev_repayment, credit_limit, balance, min_payment, purchase_count, bill_amount, adjustment, revolving_interest, available_amount, cash_advance_limit INTO NAME name VALUE v
),
bill_stats AS (
  SELECT k.user_id, k.loan_ts, st.status, ms.m,
         coalesce(sum(l.v), 0.0) AS s_sum, coalesce(avg(l.v), 0.0) AS s_mean,
         coalesce(var_pop(l.v), 0.0) AS s_var, coalesce(stddev_pop(l.v), 0.0) AS s_std
  FROM bill_keys k CROSS JOIN (VALUES (1), (0)) st(status) CROSS JOIN measures ms
  LEFT JOIN bill_long l ON l.user_id = k.user_id AND l.loan_ts = k.loan_ts AND l.status = st.status AND l.name = ms.name
  GROUP BY k.user_id, k.loan_ts, st.status, ms.m
),
event_keys AS (SELECT user_id, loan_ts FROM bill_keys UNION SELECT user_id, loan_ts FROM bank_keys),
all_keys AS (
  SELECT user_id, loan_ts FROM event_keys
  UNION ALL
  SELECT user_id, CAST(NULL AS BIGINT) FROM profile WHERE user_id NOT IN (SELECT user_id FROM event_keys)
),
entries AS (
  SELECT k.user_id, k.loan_ts, e.idx, e.val
  FROM all_keys k JOIN profile p ON p.user_id = k.user_id,
  LATERAL (SELECT unnest([0, 1, 2, 3, 4]) AS idx,
                  unnest([p.attr_1, p.attr_2, p.attr_3, p.attr_4, p.attr_5])::DOUBLE AS val) e
  UNION ALL
  SELECT k.user_id, k.loan_ts, 0, 0.0 FROM all_keys k WHERE k.user_id NOT IN (SELECT user_id FROM profile)
  UNION ALL
  SELECT user_id, loan_ts, 6, CAST(bill_count AS DOUBLE) FROM bill_keys
  UNION ALL
  SELECT user_id, loan_ts, 7, CAST(bank_count AS DOUBLE) FROM bill_keys
  UNION ALL
  SELECT user_id, loan_ts, CASE WHEN status = 1 THEN 8 ELSE 52 END + 4 * m + j, val
  FROM bill_stats, LATERAL (SELECT unnest([0, 1, 2, 3]) AS j, unnest([s_sum, s_mean, s_var, s_std]) AS val)
  UNION ALL
  SELECT k.user_id, k.loan_ts, 6, 0.0 FROM all_keys k
  WHERE NOT EXISTS (SELECT 1 FROM bill_keys b WHERE b.user_id = k.user_id AND b.loan_ts = k.loan_ts)
  UNION ALL
  SELECT user_id, loan_ts, 100 + 5 * seg + j, val
  FROM bank_stats, LATERAL (SELECT unnest([0, 1, 2, 3, 4]) AS j, unnest([s_sum, s_count, s_mean, s_var, s_std]) AS val)
  UNION ALL
  SELECT k.user_id, k.loan_ts, 100, 0.0 FROM all_keys k
  WHERE NOT EXISTS (SELECT 1 FROM bank_keys b WHERE b.user_id = k.user_id AND b.loan_ts = k.loan_ts)
),
features AS (
  SELECT user_id, loan_ts, list({'index': CAST(idx AS INTEGER), 'value': val} ORDER BY idx) AS features
  FROM entries GROUP BY user_id, loan_ts
)
SELECT user_id, loan_ts, features FROM features
