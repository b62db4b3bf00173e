-- Every distinct traffic key combination of the loaded years, once, with its first year.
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
