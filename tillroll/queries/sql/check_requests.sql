WITH counted AS (
    SELECT request_id,
           CASE WHEN r.client IS NULL THEN 'no_client'
                WHEN end_date IS NULL THEN 'bad_date'
                WHEN window_days IS NULL OR window_days < 1 THEN 'bad_days' END AS refusal,
           count(DISTINCT ticket_id) AS found
    FROM {{requests}} AS r
    LEFT JOIN {{tickets_with_day}} AS t
        ON t.client = r.client AND purchase_date <= end_date
       AND end_date - purchase_date < window_days
    GROUP BY ALL)
SELECT request_id,
       coalesce(refusal, CASE WHEN found = 0 THEN 'unknown_client' ELSE 'ok' END) AS status,
       CASE WHEN refusal IS NULL THEN found END AS ticket_count
FROM counted
