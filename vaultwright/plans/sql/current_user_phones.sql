-- Each customer's phones stored by the customer's latest phone load.
WITH sat_u AS (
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
),
newest AS (SELECT user_id, max(load_date) AS load_date FROM sat_u GROUP BY user_id)
SELECT s.user_id, s.phone, s.load_date, max(s.effective_from) AS effective_from
FROM sat_u s JOIN newest n ON s.user_id IS NOT DISTINCT FROM n.user_id AND s.load_date = n.load_date
GROUP BY 1, 2, 3
