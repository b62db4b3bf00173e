-- Every distinct payment key combination of the loaded years, once, with its first year.
WITH loaded AS (
    SELECT CAST(user_id AS VARCHAR) AS user_key,
           billing_period AS billing_period_key,
           pay_doc_type AS pay_doc_type_key,
           account AS account_key,
           CAST(year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) AS INTEGER) AS y
    FROM stg_payment WHERE year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) BETWEEN 2013 AND 2017
)
SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(billing_period_key) || ':' || billing_period_key, '~') || ';' || coalesce(length(pay_doc_type_key) || ':' || pay_doc_type_key, '~') || ';' || coalesce(length(account_key) || ':' || account_key, '~')) AS pay_pk,
       md5(coalesce(length(user_key) || ':' || user_key, '~')) AS user_pk,
       md5(coalesce(length(billing_period_key) || ':' || billing_period_key, '~')) AS billing_period_pk,
       md5(coalesce(length(pay_doc_type_key) || ':' || pay_doc_type_key, '~')) AS pay_doc_type_pk,
       md5(coalesce(length(account_key) || ':' || account_key, '~')) AS account_pk,
       user_key, billing_period_key, pay_doc_type_key, account_key,
       make_timestamp(min(y), 1, 1, 0, 0, 0) AS load_date, 'payment' AS record_source
FROM loaded
GROUP BY user_key, billing_period_key, pay_doc_type_key, account_key
