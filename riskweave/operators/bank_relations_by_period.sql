WITH bills AS (
  SELECT user_id, ts // 2592000 AS period, bank_id FROM bill_detail
  WHERE ts > 0 AND status IS NOT NULL AND prev_bill_amount IS NOT NULL AND prev_repayment IS NOT NULL
    AND credit_limit IS NOT NULL AND balance IS NOT NULL AND min_payment IS NOT NULL AND purchase_count IS NOT NULL
    AND bill_amount IS NOT NULL AND adjustment IS NOT NULL AND revolving_interest IS NOT NULL
    AND available_amount IS NOT NULL AND cash_advance_limit IS NOT NULL
)
SELECT p.user_id, p.period, count(*) AS bill_count, count(DISTINCT b.bank_id) AS bank_count
FROM (SELECT DISTINCT user_id, period FROM bills) p
JOIN bills b ON b.user_id = p.user_id AND b.period BETWEEN p.period - 11 AND p.period
GROUP BY ALL
