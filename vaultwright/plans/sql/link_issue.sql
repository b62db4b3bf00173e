-- Every distinct issue key combination of the loaded years, once, with its first year.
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
