-- Row count of every vault table after loading the yearly schedule.
SELECT 'hub_user' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT CAST(user_id AS VARCHAR) AS k, CAST(year(CAST(created_at AS TIMESTAMP)) AS INTEGER) AS y, 'billing' AS src
        FROM stg_billing WHERE year(CAST(created_at AS TIMESTAMP)) BETWEEN 2013 AND 2017
        UNION ALL
        SELECT CAST(user_id AS VARCHAR) AS k, CAST(year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) AS INTEGER) AS y, 'payment' AS src
        FROM stg_payment WHERE year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) BETWEEN 2013 AND 2017
        UNION ALL
        SELECT CAST(user_id AS VARCHAR) AS k, CAST(year(make_timestamp(("timestamp" // 1000) * 1000000)) AS INTEGER) AS y, 'traffic' AS src
        FROM stg_traffic WHERE year(make_timestamp(("timestamp" // 1000) * 1000000)) BETWEEN 2013 AND 2017
        UNION ALL
        SELECT CAST(CAST(trim(user_id) AS INTEGER) AS VARCHAR) AS k, CAST(year(start_time) AS INTEGER) AS y, 'issue' AS src
        FROM stg_issue WHERE year(start_time) BETWEEN 2013 AND 2017
        UNION ALL
        SELECT CAST(user_id AS VARCHAR) AS k, CAST(year(registered_at) AS INTEGER) AS y, 'mdm' AS src
        FROM mdm_user WHERE year(registered_at) BETWEEN 2010 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS user_pk, f.k AS user_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_billing_period' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT billing_period AS k, CAST(year(CAST(created_at AS TIMESTAMP)) AS INTEGER) AS y, 'billing' AS src
        FROM stg_billing WHERE year(CAST(created_at AS TIMESTAMP)) BETWEEN 2013 AND 2017
        UNION ALL
        SELECT billing_period AS k, CAST(year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) AS INTEGER) AS y, 'payment' AS src
        FROM stg_payment WHERE year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) BETWEEN 2013 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS billing_period_pk, f.k AS billing_period_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_service' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT service AS k, CAST(year(CAST(created_at AS TIMESTAMP)) AS INTEGER) AS y, 'billing' AS src
        FROM stg_billing WHERE year(CAST(created_at AS TIMESTAMP)) BETWEEN 2013 AND 2017
        UNION ALL
        SELECT service AS k, CAST(year(start_time) AS INTEGER) AS y, 'issue' AS src
        FROM stg_issue WHERE year(start_time) BETWEEN 2013 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS service_pk, f.k AS service_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_tariff' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT tariff AS k, CAST(year(CAST(created_at AS TIMESTAMP)) AS INTEGER) AS y, 'billing' AS src
        FROM stg_billing WHERE year(CAST(created_at AS TIMESTAMP)) BETWEEN 2013 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS tariff_pk, f.k AS tariff_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_legal_type' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT legal_type AS k, CAST(year(registered_at) AS INTEGER) AS y, 'mdm' AS src
        FROM mdm_user WHERE year(registered_at) BETWEEN 2010 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS legal_type_pk, f.k AS legal_type_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_district' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT district AS k, CAST(year(registered_at) AS INTEGER) AS y, 'mdm' AS src
        FROM mdm_user WHERE year(registered_at) BETWEEN 2010 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS district_pk, f.k AS district_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_billing_mode' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT billing_mode AS k, CAST(year(registered_at) AS INTEGER) AS y, 'mdm' AS src
        FROM mdm_user WHERE year(registered_at) BETWEEN 2010 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS billing_mode_pk, f.k AS billing_mode_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_pay_doc_type' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT pay_doc_type AS k, CAST(year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) AS INTEGER) AS y, 'payment' AS src
        FROM stg_payment WHERE year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) BETWEEN 2013 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS pay_doc_type_pk, f.k AS pay_doc_type_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_account' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT account AS k, CAST(year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) AS INTEGER) AS y, 'payment' AS src
        FROM stg_payment WHERE year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) BETWEEN 2013 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS account_pk, f.k AS account_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'hub_device' AS table_name, count(*) AS row_count FROM (
    WITH keys AS (
        SELECT device_id AS k, CAST(year(make_timestamp(("timestamp" // 1000) * 1000000)) AS INTEGER) AS y, 'traffic' AS src
        FROM stg_traffic WHERE year(make_timestamp(("timestamp" // 1000) * 1000000)) BETWEEN 2013 AND 2017
    ),
    first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
    SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS device_pk, f.k AS device_key,
           make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
    FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
    GROUP BY f.k, f.y
) t
UNION ALL
SELECT 'link_billing' AS table_name, count(*) AS row_count FROM (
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
) t
UNION ALL
SELECT 'link_payment' AS table_name, count(*) AS row_count FROM (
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
) t
UNION ALL
SELECT 'link_traffic' AS table_name, count(*) AS row_count FROM (
    WITH loaded AS (
        SELECT CAST(user_id AS VARCHAR) AS user_key,
               device_id AS device_key,
               CAST(year(make_timestamp(("timestamp" // 1000) * 1000000)) AS INTEGER) AS y
        FROM stg_traffic WHERE year(make_timestamp(("timestamp" // 1000) * 1000000)) BETWEEN 2013 AND 2017
    )
    SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(device_key) || ':' || device_key, '~')) AS traffic_pk,
           md5(coalesce(length(user_key) || ':' || user_key, '~')) AS user_pk,
           md5(coalesce(length(device_key) || ':' || device_key, '~')) AS device_pk,
           user_key, device_key,
           make_timestamp(min(y), 1, 1, 0, 0, 0) AS load_date, 'traffic' AS record_source
    FROM loaded
    GROUP BY user_key, device_key
) t
UNION ALL
SELECT 'link_issue' AS table_name, count(*) AS row_count FROM (
    WITH loaded AS (
        SELECT CAST(CAST(trim(user_id) AS INTEGER) AS VARCHAR) AS user_key,
               service AS service_key,
               CAST(year(start_time) AS INTEGER) AS y
        FROM stg_issue WHERE year(start_time) BETWEEN 2013 AND 2017
    )
    SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(service_key) || ':' || service_key, '~')) AS issue_pk,
           md5(coalesce(length(user_key) || ':' || user_key, '~')) AS user_pk,
           md5(coalesce(length(service_key) || ':' || service_key, '~')) AS service_pk,
           user_key, service_key,
           make_timestamp(min(y), 1, 1, 0, 0, 0) AS load_date, 'issue' AS record_source
    FROM loaded
    GROUP BY user_key, service_key
) t
UNION ALL
SELECT 'link_mdm' AS table_name, count(*) AS row_count FROM (
    WITH loaded AS (
        SELECT CAST(user_id AS VARCHAR) AS user_key,
               legal_type AS legal_type_key,
               district AS district_key,
               billing_mode AS billing_mode_key,
               CAST(year(registered_at) AS INTEGER) AS y
        FROM mdm_user WHERE year(registered_at) BETWEEN 2010 AND 2017
    )
    SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(legal_type_key) || ':' || legal_type_key, '~') || ';' || coalesce(length(district_key) || ':' || district_key, '~') || ';' || coalesce(length(billing_mode_key) || ':' || billing_mode_key, '~')) AS mdm_pk,
           md5(coalesce(length(user_key) || ':' || user_key, '~')) AS user_pk,
           md5(coalesce(length(legal_type_key) || ':' || legal_type_key, '~')) AS legal_type_pk,
           md5(coalesce(length(district_key) || ':' || district_key, '~')) AS district_pk,
           md5(coalesce(length(billing_mode_key) || ':' || billing_mode_key, '~')) AS billing_mode_pk,
           user_key, legal_type_key, district_key, billing_mode_key,
           make_timestamp(min(y), 1, 1, 0, 0, 0) AS load_date, 'mdm' AS record_source
    FROM loaded
    GROUP BY user_key, legal_type_key, district_key, billing_mode_key
) t
UNION ALL
SELECT 'sat_billing_details' AS table_name, count(*) AS row_count FROM (
    WITH typed AS (
        SELECT user_id, billing_period, service, tariff, CAST(trim(sum) AS DECIMAL(10,2)) AS sum,
               CAST(created_at AS TIMESTAMP) AS effective_from
        FROM stg_billing
    ),
    batch AS (
        SELECT DISTINCT *, CAST(year(effective_from) AS INTEGER) AS y FROM typed
        WHERE year(effective_from) BETWEEN 2013 AND 2017
    ),
    s2013 AS (SELECT * FROM batch WHERE y = 2013),
    s2014 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2014 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.billing_period IS NOT DISTINCT FROM b.billing_period AND s.service IS NOT DISTINCT FROM b.service AND s.tariff IS NOT DISTINCT FROM b.tariff AND s.sum IS NOT DISTINCT FROM b.sum
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id AND l.billing_period IS NOT DISTINCT FROM b.billing_period AND l.service IS NOT DISTINCT FROM b.service AND l.tariff IS NOT DISTINCT FROM b.tariff)
        )
    ),
    s2015 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2015 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.billing_period IS NOT DISTINCT FROM b.billing_period AND s.service IS NOT DISTINCT FROM b.service AND s.tariff IS NOT DISTINCT FROM b.tariff AND s.sum IS NOT DISTINCT FROM b.sum
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id AND l.billing_period IS NOT DISTINCT FROM b.billing_period AND l.service IS NOT DISTINCT FROM b.service AND l.tariff IS NOT DISTINCT FROM b.tariff)
        )
    ),
    s2016 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2016 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.billing_period IS NOT DISTINCT FROM b.billing_period AND s.service IS NOT DISTINCT FROM b.service AND s.tariff IS NOT DISTINCT FROM b.tariff AND s.sum IS NOT DISTINCT FROM b.sum
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id AND l.billing_period IS NOT DISTINCT FROM b.billing_period AND l.service IS NOT DISTINCT FROM b.service AND l.tariff IS NOT DISTINCT FROM b.tariff)
        )
    ),
    s2017 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2017 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.billing_period IS NOT DISTINCT FROM b.billing_period AND s.service IS NOT DISTINCT FROM b.service AND s.tariff IS NOT DISTINCT FROM b.tariff AND s.sum IS NOT DISTINCT FROM b.sum
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id AND l.billing_period IS NOT DISTINCT FROM b.billing_period AND l.service IS NOT DISTINCT FROM b.service AND l.tariff IS NOT DISTINCT FROM b.tariff)
        )
    ),
    stored AS (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016 UNION ALL SELECT * FROM s2017),
    texts AS (SELECT *, CAST(user_id AS VARCHAR) AS _k0, billing_period AS _k1, service AS _k2, tariff AS _k3, CAST(sum AS VARCHAR) AS _a0 FROM stored)
    SELECT md5(coalesce(length(_k0) || ':' || _k0, '~') || ';' || coalesce(length(_k1) || ':' || _k1, '~') || ';' || coalesce(length(_k2) || ':' || _k2, '~') || ';' || coalesce(length(_k3) || ':' || _k3, '~')) AS billing_pk,
           user_id, billing_period, service, tariff, sum,
           effective_from,
           make_timestamp(y, 1, 1, 0, 0, 0) AS load_date,
           md5(coalesce(length(_a0) || ':' || _a0, '~')) AS billing_hashdiff,
           'billing' AS record_source
    FROM texts
) t
UNION ALL
SELECT 'sat_payment_details' AS table_name, count(*) AS row_count FROM (
    WITH typed AS (
        SELECT user_id, billing_period, pay_doc_type, account, pay_doc_num, sum,
               CAST(CAST(CAST(pay_date AS TIMESTAMP) AS DATE) AS TIMESTAMP) AS effective_from
        FROM stg_payment
    ),
    batch AS (
        SELECT DISTINCT *, CAST(year(effective_from) AS INTEGER) AS y FROM typed
        WHERE year(effective_from) BETWEEN 2013 AND 2017
    ),
    s2013 AS (SELECT * FROM batch WHERE y = 2013),
    s2014 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2014 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.billing_period IS NOT DISTINCT FROM b.billing_period AND s.pay_doc_type IS NOT DISTINCT FROM b.pay_doc_type AND s.account IS NOT DISTINCT FROM b.account AND s.pay_doc_num IS NOT DISTINCT FROM b.pay_doc_num AND s.sum IS NOT DISTINCT FROM b.sum
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id AND l.billing_period IS NOT DISTINCT FROM b.billing_period AND l.pay_doc_type IS NOT DISTINCT FROM b.pay_doc_type AND l.account IS NOT DISTINCT FROM b.account)
        )
    ),
    s2015 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2015 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.billing_period IS NOT DISTINCT FROM b.billing_period AND s.pay_doc_type IS NOT DISTINCT FROM b.pay_doc_type AND s.account IS NOT DISTINCT FROM b.account AND s.pay_doc_num IS NOT DISTINCT FROM b.pay_doc_num AND s.sum IS NOT DISTINCT FROM b.sum
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id AND l.billing_period IS NOT DISTINCT FROM b.billing_period AND l.pay_doc_type IS NOT DISTINCT FROM b.pay_doc_type AND l.account IS NOT DISTINCT FROM b.account)
        )
    ),
    s2016 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2016 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.billing_period IS NOT DISTINCT FROM b.billing_period AND s.pay_doc_type IS NOT DISTINCT FROM b.pay_doc_type AND s.account IS NOT DISTINCT FROM b.account AND s.pay_doc_num IS NOT DISTINCT FROM b.pay_doc_num AND s.sum IS NOT DISTINCT FROM b.sum
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id AND l.billing_period IS NOT DISTINCT FROM b.billing_period AND l.pay_doc_type IS NOT DISTINCT FROM b.pay_doc_type AND l.account IS NOT DISTINCT FROM b.account)
        )
    ),
    s2017 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2017 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.billing_period IS NOT DISTINCT FROM b.billing_period AND s.pay_doc_type IS NOT DISTINCT FROM b.pay_doc_type AND s.account IS NOT DISTINCT FROM b.account AND s.pay_doc_num IS NOT DISTINCT FROM b.pay_doc_num AND s.sum IS NOT DISTINCT FROM b.sum
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id AND l.billing_period IS NOT DISTINCT FROM b.billing_period AND l.pay_doc_type IS NOT DISTINCT FROM b.pay_doc_type AND l.account IS NOT DISTINCT FROM b.account)
        )
    ),
    stored AS (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016 UNION ALL SELECT * FROM s2017),
    texts AS (SELECT *, CAST(user_id AS VARCHAR) AS _k0, billing_period AS _k1, pay_doc_type AS _k2, account AS _k3, CAST(pay_doc_num AS VARCHAR) AS _a0, CAST(sum AS VARCHAR) AS _a1 FROM stored)
    SELECT md5(coalesce(length(_k0) || ':' || _k0, '~') || ';' || coalesce(length(_k1) || ':' || _k1, '~') || ';' || coalesce(length(_k2) || ':' || _k2, '~') || ';' || coalesce(length(_k3) || ':' || _k3, '~')) AS pay_pk,
           user_id, billing_period, pay_doc_type, account, pay_doc_num, sum,
           effective_from,
           make_timestamp(y, 1, 1, 0, 0, 0) AS load_date,
           md5(coalesce(length(_a0) || ':' || _a0, '~') || ';' || coalesce(length(_a1) || ':' || _a1, '~')) AS payment_hashdiff,
           'payment' AS record_source
    FROM texts
) t
UNION ALL
SELECT 'sat_user_details' AS table_name, count(*) AS row_count FROM (
    WITH typed AS (
        SELECT user_id, phone, CAST(CAST(CAST(pay_date AS TIMESTAMP) AS DATE) AS TIMESTAMP) AS effective_from
        FROM stg_payment
    ),
    batch AS (
        SELECT DISTINCT *, CAST(year(effective_from) AS INTEGER) AS y FROM typed
        WHERE year(effective_from) BETWEEN 2013 AND 2017
    ),
    s2013 AS (SELECT * FROM batch WHERE y = 2013),
    s2014 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2014 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.phone IS NOT DISTINCT FROM b.phone
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id)
        )
    ),
    s2015 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2015 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.phone IS NOT DISTINCT FROM b.phone
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id)
        )
    ),
    s2016 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2016 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.phone IS NOT DISTINCT FROM b.phone
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id)
        )
    ),
    s2017 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2017 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016) s
            WHERE s.user_id IS NOT DISTINCT FROM b.user_id AND s.phone IS NOT DISTINCT FROM b.phone
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016) l WHERE l.user_id IS NOT DISTINCT FROM b.user_id)
        )
    ),
    stored AS (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016 UNION ALL SELECT * FROM s2017),
    texts AS (SELECT *, CAST(user_id AS VARCHAR) AS _k0, phone AS _a0 FROM stored)
    SELECT md5(coalesce(length(_k0) || ':' || _k0, '~')) AS user_pk,
           user_id, phone,
           effective_from,
           make_timestamp(y, 1, 1, 0, 0, 0) AS load_date,
           md5(coalesce(length(_a0) || ':' || _a0, '~')) AS user_hashdiff,
           'payment' AS record_source
    FROM texts
) t
UNION ALL
SELECT 'sat_traffic_details' AS table_name, count(*) AS row_count FROM (
    WITH typed AS (
        SELECT DISTINCT user_id, device_id, make_timestamp(("timestamp" // 1000) * 1000000) AS time_stamp,
               bytes_sent, bytes_received
        FROM stg_traffic
        WHERE year(time_stamp) BETWEEN 2013 AND 2017
    ),
    texts AS (SELECT *, CAST(user_id AS VARCHAR) AS user_key, strftime(time_stamp, '%Y-%m-%d %H:%M:%S.%f') AS ts_text, CAST(bytes_sent AS VARCHAR) AS sent_text, CAST(bytes_received AS VARCHAR) AS received_text FROM typed)
    SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(device_id) || ':' || device_id, '~')) AS traffic_pk,
           user_id, device_id, time_stamp, bytes_sent, bytes_received,
           time_stamp AS effective_from,
           make_timestamp(year(time_stamp), 1, 1, 0, 0, 0) AS load_date,
           md5(coalesce(length(ts_text) || ':' || ts_text, '~') || ';' || coalesce(length(sent_text) || ':' || sent_text, '~') || ';' || coalesce(length(received_text) || ':' || received_text, '~')) AS traffic_hashdiff,
           'traffic' AS record_source
    FROM texts
) t
UNION ALL
SELECT 'sat_device_details' AS table_name, count(*) AS row_count FROM (
    WITH typed AS (
        SELECT device_id, device_ip_addr, make_timestamp(("timestamp" // 1000) * 1000000) AS effective_from
        FROM stg_traffic
    ),
    batch AS (
        SELECT DISTINCT *, CAST(year(effective_from) AS INTEGER) AS y FROM typed
        WHERE year(effective_from) BETWEEN 2013 AND 2017
    ),
    s2013 AS (SELECT * FROM batch WHERE y = 2013),
    s2014 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2014 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013) s
            WHERE s.device_id IS NOT DISTINCT FROM b.device_id AND s.device_ip_addr IS NOT DISTINCT FROM b.device_ip_addr
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013) l WHERE l.device_id IS NOT DISTINCT FROM b.device_id)
        )
    ),
    s2015 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2015 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014) s
            WHERE s.device_id IS NOT DISTINCT FROM b.device_id AND s.device_ip_addr IS NOT DISTINCT FROM b.device_ip_addr
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014) l WHERE l.device_id IS NOT DISTINCT FROM b.device_id)
        )
    ),
    s2016 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2016 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015) s
            WHERE s.device_id IS NOT DISTINCT FROM b.device_id AND s.device_ip_addr IS NOT DISTINCT FROM b.device_ip_addr
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015) l WHERE l.device_id IS NOT DISTINCT FROM b.device_id)
        )
    ),
    s2017 AS (
        SELECT b.* FROM batch b
        WHERE b.y = 2017 AND NOT EXISTS (
            SELECT 1 FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016) s
            WHERE s.device_id IS NOT DISTINCT FROM b.device_id AND s.device_ip_addr IS NOT DISTINCT FROM b.device_ip_addr
              AND s.y = (SELECT max(l.y) FROM (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016) l WHERE l.device_id IS NOT DISTINCT FROM b.device_id)
        )
    ),
    stored AS (SELECT * FROM s2013 UNION ALL SELECT * FROM s2014 UNION ALL SELECT * FROM s2015 UNION ALL SELECT * FROM s2016 UNION ALL SELECT * FROM s2017),
    texts AS (SELECT *, device_id AS _k0, device_ip_addr AS _a0 FROM stored)
    SELECT md5(coalesce(length(_k0) || ':' || _k0, '~')) AS device_pk,
           device_id, device_ip_addr,
           effective_from,
           make_timestamp(y, 1, 1, 0, 0, 0) AS load_date,
           md5(coalesce(length(_a0) || ':' || _a0, '~')) AS device_hashdiff,
           'traffic' AS record_source
    FROM texts
) t
UNION ALL
SELECT 'sat_issue_details' AS table_name, count(*) AS row_count FROM (
    WITH typed AS (
        SELECT DISTINCT CAST(trim(user_id) AS INTEGER) AS user_id, service, start_time, end_time, title, description
        FROM stg_issue
        WHERE year(start_time) BETWEEN 2013 AND 2017
    ),
    texts AS (SELECT *, CAST(user_id AS VARCHAR) AS user_key, strftime(start_time, '%Y-%m-%d %H:%M:%S.%f') AS start_text, strftime(end_time, '%Y-%m-%d %H:%M:%S.%f') AS end_text FROM typed)
    SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(service) || ':' || service, '~')) AS issue_pk,
           user_id, service, start_time, end_time, title, description,
           start_time AS effective_from,
           make_timestamp(year(start_time), 1, 1, 0, 0, 0) AS load_date,
           md5(coalesce(length(start_text) || ':' || start_text, '~') || ';' || coalesce(length(end_text) || ':' || end_text, '~') || ';' || coalesce(length(title) || ':' || title, '~') || ';' || coalesce(length(description) || ':' || description, '~')) AS issue_hashdiff,
           'issue' AS record_source
    FROM texts
) t
UNION ALL
SELECT 'sat_mdm_details' AS table_name, count(*) AS row_count FROM (
    WITH typed AS (
        SELECT DISTINCT user_id, legal_type, district, billing_mode, is_vip, registered_at
        FROM mdm_user
        WHERE year(registered_at) BETWEEN 2010 AND 2017
    ),
    texts AS (SELECT *, CAST(user_id AS VARCHAR) AS user_key, CAST(is_vip AS VARCHAR) AS vip_text, strftime(registered_at, '%Y-%m-%d %H:%M:%S.%f') AS registered_text FROM typed)
    SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(legal_type) || ':' || legal_type, '~') || ';' || coalesce(length(district) || ':' || district, '~') || ';' || coalesce(length(billing_mode) || ':' || billing_mode, '~')) AS mdm_pk,
           user_id, legal_type, district, billing_mode, is_vip, registered_at,
           registered_at AS effective_from,
           make_timestamp(year(registered_at), 1, 1, 0, 0, 0) AS load_date,
           md5(coalesce(length(vip_text) || ':' || vip_text, '~') || ';' || coalesce(length(registered_text) || ':' || registered_text, '~')) AS mdm_hashdiff,
           'mdm' AS record_source
    FROM texts
) t
