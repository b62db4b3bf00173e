-- Distinct typed tickets of the loaded years counted per customer and opening year.
WITH tickets AS (
    SELECT DISTINCT CAST(trim(user_id) AS INTEGER) AS user_id, service, start_time, end_time, title, description
    FROM stg_issue
)
SELECT CAST(year(start_time) AS INTEGER) AS billing_year, user_id, count(*) AS issue_cnt
FROM tickets
WHERE year(start_time) BETWEEN 2013 AND 2017
GROUP BY 1, 2
