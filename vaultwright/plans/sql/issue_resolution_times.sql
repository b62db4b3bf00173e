-- Distinct typed tickets per service and opening year: open tickets and hours to close.
WITH tickets AS (
    SELECT DISTINCT CAST(trim(user_id) AS INTEGER) AS user_id, start_time, end_time, title, description, service
    FROM stg_issue
)
SELECT service, CAST(year(start_time) AS INTEGER) AS open_year,
       count(*) AS tickets,
       count(*) FILTER (WHERE end_time IS NULL) AS still_open,
       avg(CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 3600000000.0) AS avg_hours,
       max(CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 3600000000.0) AS max_hours
FROM tickets
GROUP BY 1, 2
