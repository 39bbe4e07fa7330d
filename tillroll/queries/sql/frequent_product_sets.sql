-- Each set is listed once per basket that holds it, and grows by the basket's later names.
WITH RECURSIVE members AS {{basket_members}},
size AS (SELECT count(DISTINCT (client, ticket_id)) AS all_baskets FROM members),
held AS (
    SELECT client, ticket_id, [name] AS names, all_baskets
    FROM members, size
    QUALIFY count(*) OVER (PARTITION BY name) >= greatest(5, all_baskets * 0.002)
    UNION ALL
    SELECT client, ticket_id, list_append(names, name), all_baskets
    FROM held JOIN members USING (client, ticket_id)
    WHERE name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, name) >= greatest(5, all_baskets * 0.002))
SELECT names, len(names)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / all_baskets AS support
FROM held
GROUP BY names, all_baskets
