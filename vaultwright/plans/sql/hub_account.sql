-- Every account key of the loaded years, once, with the first year that
-- carried it and the first feed by name among those of that year.
WITH keys AS (
    SELECT account AS k, CAST(year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) AS INTEGER) AS y, 'payment' AS src
    FROM stg_payment WHERE year(CAST(CAST(pay_date AS TIMESTAMP) AS DATE)) BETWEEN 2013 AND 2017
),
first_year AS (SELECT k, min(y) AS y FROM keys GROUP BY k)
SELECT md5(coalesce(length(f.k) || ':' || f.k, '~')) AS account_pk, f.k AS account_key,
       make_timestamp(f.y, 1, 1, 0, 0, 0) AS load_date, min(s.src) AS record_source
FROM first_year f JOIN keys s ON s.k IS NOT DISTINCT FROM f.k AND s.y = f.y
GROUP BY f.k, f.y
