-- Billed customer-years whose customer has no stored profile.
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
)
SELECT billing_year, user_id, billing_sum
FROM bills
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM sat_m WHERE user_id IS NOT NULL)
