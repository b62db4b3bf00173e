-- Distinct typed payments made in another calendar year than the period they pay.
WITH payments AS (
    SELECT DISTINCT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period,
           CAST(CAST(pay_date AS TIMESTAMP) AS DATE) AS pay_date, sum
    FROM stg_payment
)
SELECT CAST(split_part(billing_period, '-', 1) AS INTEGER) AS billing_year,
       CAST(year(pay_date) AS INTEGER) AS pay_year,
       count(*) AS payments,
       CAST(sum(sum) AS DECIMAL(20,2)) AS amount
FROM payments
WHERE pay_date IS NOT NULL
  AND year(pay_date) <> CAST(split_part(billing_period, '-', 1) AS INTEGER)
GROUP BY 1, 2
