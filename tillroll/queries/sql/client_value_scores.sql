WITH clients AS (
    SELECT client,
           (SELECT max(purchase_date) FROM purchase_history) - max(purchase_date) AS recency_days,
           count(DISTINCT ticket_id) AS ticket_count,
           sum(amount) AS spend
    FROM purchase_history
    GROUP BY client)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY ticket_count) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM clients
