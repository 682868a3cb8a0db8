-- Total and number of non-null amounts per user over the whole bank log.
SELECT user_id, coalesce(sum(amount), 0.0) AS total, count(amount) AS n
FROM bank_detail GROUP BY user_id
