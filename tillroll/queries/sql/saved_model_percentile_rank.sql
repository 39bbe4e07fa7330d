WITH placed AS (
    SELECT client, item_id,
           (rank() OVER (PARTITION BY client ORDER BY score DESC) - 1)
               / count(*) OVER (PARTITION BY client) AS percentile
    FROM {{scores}})
SELECT client, count(*) AS product_count, sum(purchases)::BIGINT AS purchases,
       sum(purchases * percentile) / sum(purchases) AS mean_percentile
FROM placed JOIN {{counts}} USING (client, item_id)
GROUP BY client
