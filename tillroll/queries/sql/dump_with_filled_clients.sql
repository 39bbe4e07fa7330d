WITH ticket_dump AS (
    SELECT 0 AS file_id,
           replace(replace(replace(string_agg(text, chr(10) ORDER BY piece_no),
                                   '"descr"', '"name"'), '"qty"', '"units"'), '"total"', '"amount"')
               AS body
    FROM long_dump),
filled AS (
    SELECT ticket_id, items, client IS NULL AS filled,
           last_value(client IGNORE NULLS) OVER (ORDER BY doc_no) AS buyer
    FROM {{documents}}
    WHERE NOT broken),
lines AS MATERIALIZED (
    SELECT buyer AS client, ticket_id, filled, translate(item.name, ',()[]', '.') AS name,
           item.units, item.amount
    FROM (SELECT *, unnest(items) AS item FROM filled)
    WHERE buyer IS NOT NULL AND item.units <> 0 AND {{is_real_item}})
SELECT 99999 + row_number() OVER (ORDER BY name) AS item_id, *
FROM {{product_totals}}
JOIN (SELECT name, count(DISTINCT client) AS buyers, count(*) FILTER (filled) AS filled_lines
      FROM lines GROUP BY name) USING (name)
