-- Every fact row of report years 2012-2017 with its values: the report rows whose five
-- segment values are all present.
SELECT * FROM (
    WITH sat_b AS (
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
    ),
    sat_p AS (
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
    ),
    sat_t AS (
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
    ),
    sat_i AS (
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
    ),
    sat_m AS (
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
    ),
    bills AS (
        SELECT CAST(split_part(billing_period, '-', 1) AS INTEGER) AS billing_year, user_id,
               CAST(sum(sum) AS DECIMAL(20,2)) AS billing_sum
        FROM (
            SELECT user_id, billing_period, service, tariff,
                   arg_max_null(sum, (effective_from, load_date, sum IS NOT NULL, sum)) AS sum
            FROM sat_b GROUP BY user_id, billing_period, service, tariff
        ) latest
        GROUP BY 1, 2
    ),
    pays AS (
        SELECT CAST(split_part(billing_period, '-', 1) AS INTEGER) AS billing_year, user_id,
               CAST(sum(sum) AS DECIMAL(20,2)) AS payment_sum
        FROM sat_p GROUP BY 1, 2
    ),
    traffic AS (
        SELECT CAST(year(time_stamp) AS INTEGER) AS billing_year, user_id,
               CAST(sum(bytes_sent + bytes_received) AS BIGINT) AS traffic_amount
        FROM sat_t GROUP BY 1, 2
    ),
    issues AS (
        SELECT CAST(year(start_time) AS INTEGER) AS billing_year, user_id, count(*) AS issue_cnt
        FROM sat_i GROUP BY 1, 2
    )
    SELECT b.billing_year, m.legal_type, m.district, m.billing_mode,
           CAST(year(m.registered_at) AS INTEGER) AS registration_year, m.is_vip,
           CAST(sum(coalesce(p.payment_sum, 0)) AS DECIMAL(20,2)) AS payment_sum,
           CAST(sum(b.billing_sum) AS DECIMAL(20,2)) AS billing_sum,
           CAST(sum(coalesce(i.issue_cnt, 0)) AS BIGINT) AS issue_cnt,
           CAST(sum(coalesce(t.traffic_amount, 0)) AS BIGINT) AS traffic_amount
    FROM bills b
    LEFT JOIN pays p ON p.billing_year = b.billing_year AND p.user_id = b.user_id
    LEFT JOIN traffic t ON t.billing_year = b.billing_year AND t.user_id = b.user_id
    LEFT JOIN issues i ON i.billing_year = b.billing_year AND i.user_id = b.user_id
    JOIN sat_m m ON m.user_id = b.user_id
    WHERE b.billing_year BETWEEN 2012 AND 2017
    GROUP BY 1, 2, 3, 4, 5, 6
) report
WHERE billing_year IS NOT NULL AND legal_type IS NOT NULL AND district IS NOT NULL
  AND billing_mode IS NOT NULL AND registration_year IS NOT NULL
