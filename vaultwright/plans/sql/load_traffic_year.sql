-- Rows the 2015 load adds: the distinct typed sessions dated 2015 (a session's fingerprint holds its time,
-- so no earlier load can hold it).
WITH typed AS (
    SELECT DISTINCT user_id, device_id, make_timestamp(("timestamp" // 1000) * 1000000) AS time_stamp,
           bytes_sent, bytes_received
    FROM stg_traffic
    WHERE year(time_stamp) = 2015
),
texts AS (SELECT *, CAST(user_id AS VARCHAR) AS user_key, strftime(time_stamp, '%Y-%m-%d %H:%M:%S.%f') AS ts_text, CAST(bytes_sent AS VARCHAR) AS sent_text, CAST(bytes_received AS VARCHAR) AS received_text FROM typed)
SELECT md5(coalesce(length(user_key) || ':' || user_key, '~') || ';' || coalesce(length(device_id) || ':' || device_id, '~')) AS traffic_pk,
       user_id, device_id, time_stamp, bytes_sent, bytes_received,
       time_stamp AS effective_from,
       make_timestamp(year(time_stamp), 1, 1, 0, 0, 0) AS load_date,
       md5(coalesce(length(ts_text) || ':' || ts_text, '~') || ';' || coalesce(length(sent_text) || ':' || sent_text, '~') || ';' || coalesce(length(received_text) || ':' || received_text, '~')) AS traffic_hashdiff,
       'traffic' AS record_source
FROM texts
