-- Typed tickets: customer number text, trimmed, as an integer.
SELECT CAST(trim(user_id) AS INTEGER) AS user_id, start_time, end_time, title, description, service
FROM stg_issue
