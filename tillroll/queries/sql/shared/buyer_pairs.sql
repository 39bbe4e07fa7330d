-- Every two products with a common buyer, in both orders.
WITH members AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers FROM {{counts}})
SELECT a.item_id, b.item_id AS other_id, count(*) AS shared,
       count(*) / sqrt(a.buyers * b.buyers) AS cosine
FROM members AS a JOIN members AS b USING (client)
WHERE a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers
