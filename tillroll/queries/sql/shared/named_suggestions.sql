-- Each asking client's five best products among those with a saved name.
SELECT client, row_number() OVER (PARTITION BY client ORDER BY score DESC, item_id) AS rank,
       item_id, name, score
FROM {{scores}} JOIN {{saved_names}} USING (item_id)
WHERE client IN (SELECT client FROM run_requests)
QUALIFY rank <= 5
