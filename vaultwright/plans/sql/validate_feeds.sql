-- Per feed, raw rows that would fail typing, have no year, fall outside the loaded years,
-- or repeat an earlier identical row (each copy beyond the first).
WITH billing AS (
    SELECT (sum IS NOT NULL AND TRY_CAST(trim(sum) AS DECIMAL(10,2)) IS NULL)
           OR (created_at IS NOT NULL AND TRY_CAST(created_at AS TIMESTAMP) IS NULL) AS uncastable,
           created_at IS NULL AS no_year,
           year(TRY_CAST(created_at AS TIMESTAMP)) AS y
    FROM stg_billing
),
payment AS (
    SELECT pay_date IS NOT NULL AND TRY_CAST(TRY_CAST(pay_date AS TIMESTAMP) AS DATE) IS NULL AS uncastable,
           pay_date IS NULL AS no_year,
           year(TRY_CAST(TRY_CAST(pay_date AS TIMESTAMP) AS DATE)) AS y
    FROM stg_payment
),
traffic AS (
    SELECT FALSE AS uncastable, "timestamp" IS NULL AS no_year,
           year(make_timestamp(("timestamp" // 1000) * 1000000)) AS y
    FROM stg_traffic
),
issue AS (
    SELECT trim(user_id) IS NOT NULL
           AND (NOT regexp_full_match(trim(user_id), '[+-]?[0-9]+') OR TRY_CAST(trim(user_id) AS INTEGER) IS NULL) AS uncastable,
           start_time IS NULL AS no_year,
           year(start_time) AS y
    FROM stg_issue
),
mdm AS (
    SELECT FALSE AS uncastable, registered_at IS NULL AS no_year, year(registered_at) AS y FROM mdm_user
),
flags AS (
    SELECT 'billing' AS feed, uncastable, no_year, y NOT BETWEEN 2013 AND 2017 AS out_of_range FROM billing
    UNION ALL SELECT 'payment', uncastable, no_year, y NOT BETWEEN 2013 AND 2017 FROM payment
    UNION ALL SELECT 'traffic', uncastable, no_year, y NOT BETWEEN 2013 AND 2017 FROM traffic
    UNION ALL SELECT 'issue', uncastable, no_year, y NOT BETWEEN 2013 AND 2017 FROM issue
    UNION ALL SELECT 'mdm', uncastable, no_year, y NOT BETWEEN 2010 AND 2017 FROM mdm
),
counts AS (
    SELECT feed, 'uncastable' AS problem, count(*) FILTER (WHERE uncastable) AS "rows" FROM flags GROUP BY feed
    UNION ALL SELECT feed, 'no_year', count(*) FILTER (WHERE no_year) FROM flags GROUP BY feed
    UNION ALL SELECT feed, 'out_of_range', count(*) FILTER (WHERE out_of_range) FROM flags GROUP BY feed
    UNION ALL SELECT 'billing', 'repeated', (SELECT count(*) FROM stg_billing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_billing))
    UNION ALL SELECT 'payment', 'repeated', (SELECT count(*) FROM stg_payment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_payment))
    UNION ALL SELECT 'traffic', 'repeated', (SELECT count(*) FROM stg_traffic) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_traffic))
    UNION ALL SELECT 'issue', 'repeated', (SELECT count(*) FROM stg_issue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_issue))
    UNION ALL SELECT 'mdm', 'repeated', (SELECT count(*) FROM mdm_user) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mdm_user))
)
SELECT feed, problem, CAST("rows" AS BIGINT) AS "rows" FROM counts WHERE "rows" > 0
