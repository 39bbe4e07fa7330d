-- The purchase lines of the dump's dated documents.
SELECT file_id, client, ticket_id, translate(item.name, ',()[]', '.') AS name, item.units,
       item.amount, purchase_date, mall
FROM (SELECT *, unnest(items) AS item FROM {{documents}})
WHERE client IS NOT NULL AND purchase_date IS NOT NULL
  AND item.amount IS NOT NULL AND item.units <> 0 AND NOT contains(item.name, 'None')
