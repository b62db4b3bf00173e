-- Distinct sessions of the loaded years (a resent record counts once), summed per
-- customer and year; a row with a NULL counter adds nothing.
WITH sessions AS (
    SELECT DISTINCT user_id, device_id, make_timestamp(("timestamp" // 1000) * 1000000) AS time_stamp,
           bytes_sent, bytes_received
    FROM stg_traffic
)
SELECT CAST(year(time_stamp) AS INTEGER) AS billing_year, user_id,
       CAST(sum(bytes_sent + bytes_received) AS BIGINT) AS traffic_amount
FROM sessions
WHERE year(time_stamp) BETWEEN 2013 AND 2017
GROUP BY 1, 2
