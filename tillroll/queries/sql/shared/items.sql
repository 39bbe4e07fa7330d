-- One row per element of every ticket's items, uncleaned.
SELECT * EXCLUDE (item), item.name, item.units, item.amount
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS item_no
      FROM {{tickets_with_day}})
