-- Distinct customers and devices, and records, per calendar month of the session.
WITH sessions AS (
    SELECT user_id, make_timestamp(("timestamp" // 1000) * 1000000) AS time_stamp, device_id FROM stg_traffic
)
SELECT CAST(date_trunc('month', time_stamp) AS DATE) AS month,
       count(DISTINCT user_id) AS users, count(DISTINCT device_id) AS devices, count(*) AS records
FROM sessions
GROUP BY 1
