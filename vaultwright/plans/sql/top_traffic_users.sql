-- The ten customers with the most traffic per year, ties to the smaller number.
WITH sessions AS (
    SELECT DISTINCT user_id, device_id, make_timestamp(("timestamp" // 1000) * 1000000) AS time_stamp,
           bytes_sent, bytes_received
    FROM stg_traffic
),
totals AS (
    SELECT CAST(year(time_stamp) AS INTEGER) AS billing_year, user_id,
           CAST(sum(bytes_sent + bytes_received) AS BIGINT) AS traffic_amount
    FROM sessions
    WHERE year(time_stamp) BETWEEN 2013 AND 2017
    GROUP BY 1, 2
),
ranked AS (
    SELECT billing_year, user_id, traffic_amount,
           row_number() OVER (PARTITION BY billing_year ORDER BY traffic_amount DESC, user_id) AS rank
    FROM totals
    WHERE user_id IS NOT NULL AND traffic_amount IS NOT NULL
)
SELECT billing_year, CAST(rank AS INTEGER) AS rank, user_id, traffic_amount FROM ranked WHERE rank <= 10
