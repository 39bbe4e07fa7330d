WITH served AS MATERIALIZED (
    SELECT *, make_timestamp(epoch_us(requested_at))::DATE AS served_on
    FROM run_requests JOIN {{named_suggestions}} USING (client)),
credited AS (
    SELECT request_id, rank, ticket_id, units, amount, purchase_date - served_on AS wait
    FROM {{latest_lines}} JOIN served USING (client, name)
    WHERE units > 0 AND purchase_date - served_on BETWEEN 1 AND 30
    QUALIFY row_number() OVER (
        PARTITION BY seq, item_no ORDER BY requested_at DESC, request_id DESC, rank) = 1)
SELECT request_id, rank, item_id, name, count(DISTINCT ticket_id) AS ticket_count,
       coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS income,
       min(wait) AS days_to_purchase
FROM served LEFT JOIN credited USING (request_id, rank)
GROUP BY ALL
