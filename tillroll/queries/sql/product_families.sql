WITH RECURSIVE links AS (
    SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS other
    FROM {{basket_pairs}}
    WHERE together >= 3 AND together * 10 >= greatest(baskets_a, baskets_b)),
reached AS (
    SELECT name, name AS other FROM purchase_history WHERE units > 0
    UNION
    SELECT reached.name, links.other FROM reached JOIN links ON links.name = reached.other)
SELECT name, min(other) AS family, count(*) OVER (PARTITION BY min(other)) AS family_size
FROM reached
GROUP BY name
