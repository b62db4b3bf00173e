-- Every service key of the loaded years, once, with the first year that
-- carried it and the first feed by name among those of that year.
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
