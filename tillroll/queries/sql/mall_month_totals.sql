SELECT ['mall_month', 'mall', 'month', 'all'][1 + grouping(mall, month_start)] AS grain,
       mall, month_start, sum(units)::BIGINT AS units, sum(amount) AS income,
       count(DISTINCT (client, ticket_id)) AS ticket_count,
       count(DISTINCT client) AS client_count
FROM (SELECT *, date_trunc('month', purchase_date)::DATE AS month_start FROM purchase_history)
GROUP BY CUBE (mall, month_start)
HAVING count(*) > 0
