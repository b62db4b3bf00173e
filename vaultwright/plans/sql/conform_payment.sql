-- Typed payments: payment day text (optionally with a time) as a date.
SELECT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period,
       CAST(CAST(pay_date AS TIMESTAMP) AS DATE) AS pay_date, sum
FROM stg_payment
