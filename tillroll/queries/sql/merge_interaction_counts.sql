WITH fresh AS (
    SELECT client, item_id, count(DISTINCT ticket_id) AS found
    FROM {{lines}} JOIN {{ids_by_name}} USING (name)
    GROUP BY client, item_id)
SELECT client, item_id, coalesce(purchases, 0) + coalesce(found, 0) AS purchases,
       coalesce(found, 0) AS added
FROM {{counts}} FULL JOIN fresh USING (client, item_id)
