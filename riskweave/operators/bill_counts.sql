-- Bills and distinct issuing banks per user and loan over valid bills up to the loan time.
WITH cut AS (SELECT DISTINCT user_id, loan_ts FROM loan_time)
SELECT b.user_id, c.loan_ts, count(*) AS bill_count, count(DISTINCT b.bank_id) AS bank_count
FROM bill_detail b JOIN cut c ON b.user_id = c.user_id
WHERE (b.ts <= c.loan_ts OR b.ts = 0)
  AND b.status IS NOT NULL AND b.prev_bill_amount IS NOT NULL AND b.prev_repayment IS NOT NULL
  AND b.credit_limit IS NOT NULL AND b.balance IS NOT NULL AND b.min_payment IS NOT NULL
  AND b.purchase_count IS NOT NULL AND b.bill_amount IS NOT NULL AND b.adjustment IS NOT NULL
  AND b.revolving_interest IS NOT NULL AND b.available_amount IS NOT NULL AND b.cash_advance_limit IS NOT NULL
GROUP BY b.user_id, c.loan_ts
