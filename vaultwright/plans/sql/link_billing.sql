-- Every distinct billing key combination of the loaded years, once, with its first year.
WITH loaded AS (
    SELECT CAST(user_id AS VARCHAR) AS user_key,
           billing_period AS billing_period_key,
           service AS service_key,
           tariff AS tariff_key,
           CAST(year(CAST(created_at AS TIMESTAMP)) AS INTEGER) AS y
    FROM stg_billing WHERE year(CAST(created_at AS TIMESTAMP)) BETWEEN 2013 AND 2017
)
SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(billing_period_key) || ':' || billing_period_key, '~') || ';' || coalesce(length(service_key) || ':' || service_key, '~') || ';' || coalesce(length(tariff_key) || ':' || tariff_key, '~')) AS billing_pk,
       md5(coalesce(length(user_key) || ':' || user_key, '~')) AS user_pk,
       md5(coalesce(length(billing_period_key) || ':' || billing_period_key, '~')) AS billing_period_pk,
       md5(coalesce(length(service_key) || ':' || service_key, '~')) AS service_pk,
       md5(coalesce(length(tariff_key) || ':' || tariff_key, '~')) AS tariff_pk,
       user_key, billing_period_key, service_key, tariff_key,
       make_timestamp(min(y), 1, 1, 0, 0, 0) AS load_date, 'billing' AS record_source
FROM loaded
GROUP BY user_key, billing_period_key, service_key, tariff_key
