-- Customers paying with two or more phone numbers within one calendar year.
WITH payments AS (
    SELECT user_id, CAST(CAST(pay_date AS TIMESTAMP) AS DATE) AS pay_date, phone FROM stg_payment
),
per_phone AS (
    SELECT user_id, CAST(year(pay_date) AS INTEGER) AS pay_year, phone, min(pay_date) AS first_paid
    FROM payments
    WHERE pay_date IS NOT NULL AND phone IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT user_id, pay_year, count(*) AS phones,
       (list(phone ORDER BY first_paid, phone))[1] AS first_phone
FROM per_phone
GROUP BY user_id, pay_year
HAVING count(*) >= 2
