SELECT DISTINCT client, EXISTS (
           SELECT 1 FROM {{tickets_with_day}} AS t
           WHERE t.client = r.client
             AND purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30') AS has_ticket
FROM run_requests AS r
WHERE client IS NOT NULL
