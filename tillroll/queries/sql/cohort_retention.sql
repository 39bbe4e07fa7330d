WITH months AS (
    SELECT DISTINCT client, date_trunc('month', purchase_date)::DATE AS month
    FROM (SELECT client, purchase_date FROM purchase_history
          UNION ALL
          SELECT client, purchase_date FROM {{tickets_with_day}})
    WHERE client IS NOT NULL AND purchase_date IS NOT NULL),
cohorts AS (
    SELECT client, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM months
    GROUP BY client)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS active_clients, cohort_size, count(*) / cohort_size AS retention
FROM months JOIN cohorts USING (client)
GROUP BY cohort_month, month, cohort_size
