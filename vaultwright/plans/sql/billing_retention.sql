-- Customers billed in each month after their first billed month, per first month.
WITH billed AS (
    SELECT DISTINCT user_id, CAST(strptime(billing_period, '%Y-%m') AS DATE) AS month
    FROM stg_billing WHERE user_id IS NOT NULL AND billing_period IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM billed GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(cohort_size) AS cohort_size
FROM billed JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
