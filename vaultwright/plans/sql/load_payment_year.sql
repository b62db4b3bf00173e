-- Rows the 2015 load adds to the stored payment documents, after the loads of 2013 and 2014
-- (same rule as the satellite: unseen values of the parent's latest earlier load).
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
stored AS (SELECT * FROM s2015),
texts AS (SELECT *, CAST(user_id AS VARCHAR) AS _k0, billing_period AS _k1, pay_doc_type AS _k2, account AS _k3, CAST(pay_doc_num AS VARCHAR) AS _a0, CAST(sum AS VARCHAR) AS _a1 FROM stored)
SELECT md5(coalesce(length(_k0) || ':' || _k0, '~') || ';' || coalesce(length(_k1) || ':' || _k1, '~') || ';' || coalesce(length(_k2) || ':' || _k2, '~') || ';' || coalesce(length(_k3) || ':' || _k3, '~')) AS pay_pk,
       user_id, billing_period, pay_doc_type, account, pay_doc_num, sum,
       effective_from,
       make_timestamp(y, 1, 1, 0, 0, 0) AS load_date,
       md5(coalesce(length(_a0) || ':' || _a0, '~') || ';' || coalesce(length(_a1) || ':' || _a1, '~')) AS payment_hashdiff,
       'payment' AS record_source
FROM texts
