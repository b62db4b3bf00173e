-- Each device's addresses stored by the device's latest address load.
WITH sat_d AS (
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
),
newest AS (SELECT device_id, max(load_date) AS load_date FROM sat_d GROUP BY device_id)
SELECT s.device_id, s.device_ip_addr, s.load_date, max(s.effective_from) AS effective_from
FROM sat_d s JOIN newest n ON s.device_id IS NOT DISTINCT FROM n.device_id AND s.load_date = n.load_date
GROUP BY 1, 2, 3
