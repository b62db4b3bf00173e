-- Typed payments dated in 2015 with four hub keys, the payment link key, the phone and
-- document fingerprints and load metadata.
WITH typed AS (
    SELECT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period,
           CAST(CAST(pay_date AS TIMESTAMP) AS DATE) AS pay_date, sum
    FROM stg_payment
),
keyed AS (
    SELECT *, CAST(user_id AS VARCHAR) AS user_key, billing_period AS billing_period_key,
           pay_doc_type AS pay_doc_type_key, account AS account_key,
           CAST(pay_doc_num AS VARCHAR) AS doc_text, CAST(sum AS VARCHAR) AS sum_text
    FROM typed
    WHERE year(pay_date) = 2015
)
SELECT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum,
       user_key, md5(coalesce(length(user_key) || ':' || user_key, '~')) AS user_pk,
       billing_period_key, md5(coalesce(length(billing_period_key) || ':' || billing_period_key, '~')) AS billing_period_pk,
       pay_doc_type_key, md5(coalesce(length(pay_doc_type_key) || ':' || pay_doc_type_key, '~')) AS pay_doc_type_pk,
       account_key, md5(coalesce(length(account_key) || ':' || account_key, '~')) AS account_pk,
       md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' ||
           coalesce(length(billing_period_key) || ':' || billing_period_key, '~') || ';' ||
           coalesce(length(pay_doc_type_key) || ':' || pay_doc_type_key, '~') || ';' ||
           coalesce(length(account_key) || ':' || account_key, '~')) AS pay_pk,
       md5(coalesce(length(phone) || ':' || phone, '~')) AS user_hashdiff,
       md5(coalesce(length(doc_text) || ':' || doc_text, '~') || ';' ||
           coalesce(length(sum_text) || ':' || sum_text, '~')) AS payment_hashdiff,
       CAST(pay_date AS TIMESTAMP) AS effective_from,
       TIMESTAMP '2015-01-01 00:00:00' AS load_date,
       'payment' AS record_source
FROM keyed
