-- Unbroken runs of one customer's sessions on each IP address.
WITH sessions AS (
    SELECT device_ip_addr, user_id, device_id, make_timestamp(("timestamp" // 1000) * 1000000) AS t
    FROM stg_traffic WHERE user_id IS NOT NULL AND device_ip_addr IS NOT NULL
),
marked AS (
    SELECT *, lag(user_id) OVER (PARTITION BY device_ip_addr ORDER BY t, user_id) IS DISTINCT FROM user_id AS starts
    FROM sessions
),
runs AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY device_ip_addr ORDER BY t, user_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS run
    FROM marked
)
SELECT device_ip_addr, user_id, min(t) AS first_seen, max(t) AS last_seen, count(DISTINCT device_id) AS devices
FROM runs
GROUP BY device_ip_addr, user_id, run
