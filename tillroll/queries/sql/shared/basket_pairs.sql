-- Every two names with a common basket, and the baskets of each.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS baskets FROM {{basket_members}})
SELECT a.name AS name_a, b.name AS name_b, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) AS together
FROM members AS a JOIN members AS b USING (client, ticket_id)
WHERE a.name < b.name
GROUP BY ALL
