-- Devices whose sessions belong to two or more customers.
WITH sessions AS (
    SELECT user_id, make_timestamp(("timestamp" // 1000) * 1000000) AS time_stamp, device_id
    FROM stg_traffic
    WHERE user_id IS NOT NULL
)
SELECT device_id, count(DISTINCT user_id) AS users, count(*) AS records,
       min(time_stamp) AS first_seen, max(time_stamp) AS last_seen
FROM sessions
GROUP BY device_id
HAVING count(DISTINCT user_id) >= 2
