WITH texts AS (
    SELECT concat_ws('     ', client, ticket_id, name, units, amount) AS narrow,
           concat_ws('     ', narrow, purchase_date, coalesce(mall, 'null')) AS wide
    FROM purchase_history)
SELECT unnest(['full', 'narrow']) AS layout, unnest([wide, narrow]) AS line
FROM texts
WHERE NOT regexp_matches(wide, '[\r\n]')
