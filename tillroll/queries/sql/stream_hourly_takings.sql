SELECT mall, to_timestamp(floor(epoch(sold_at) / 3600) * 3600) AS hour_start,
       count(*) AS ticket_count, sum(amount) AS takings
FROM {{timely_sales}}
GROUP BY mall, hour_start
