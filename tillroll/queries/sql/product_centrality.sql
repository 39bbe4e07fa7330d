WITH RECURSIVE edges AS MATERIALIZED (
    SELECT name, other, together / sum(together) OVER (PARTITION BY name) AS share,
           count(DISTINCT name) OVER () AS n
    FROM (SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS other, together
          FROM {{basket_pairs}}
          WHERE together >= 3)),
ranks AS (
    SELECT name, count(*) AS links, 1 / n AS centrality, 0 AS iteration
    FROM edges
    GROUP BY name, n
    UNION ALL
    SELECT other, count(*), 0.15 / n + 0.85 * sum(centrality * share), iteration + 1
    FROM ranks JOIN edges USING (name)
    WHERE iteration < 20
    GROUP BY other, n, iteration)
SELECT name, links, centrality FROM ranks WHERE iteration = 20
