-- The purchase lines of the delivered tickets.
SELECT * REPLACE (translate(name, ',()[]', '.') AS name)
FROM {{items}}
WHERE client IS NOT NULL AND amount IS NOT NULL AND units <> 0 AND NOT contains(name, 'None')
