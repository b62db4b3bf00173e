-- Typed sessions: epoch milliseconds truncated to whole seconds, as UTC wall-clock time.
SELECT user_id, make_timestamp(("timestamp" // 1000) * 1000000) AS time_stamp,
       device_id, device_ip_addr, bytes_sent, bytes_received
FROM stg_traffic
