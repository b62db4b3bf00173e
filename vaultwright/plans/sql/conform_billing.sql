-- Typed bills: trimmed amount text as money (halves away from zero), issue time as timestamp.
SELECT user_id, billing_period, service, tariff,
       CAST(trim(sum) AS DECIMAL(10,2)) AS sum,
       CAST(created_at AS TIMESTAMP) AS created_at
FROM stg_billing
