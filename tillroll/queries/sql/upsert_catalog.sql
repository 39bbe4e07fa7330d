WITH lines AS {{lines}},
prices AS {{product_totals}},
saved AS {{saved_names}}
SELECT item_id, name, avg_price,
       CASE WHEN avg_price IS NULL THEN 'unsold' ELSE 'sold' END AS status
FROM saved LEFT JOIN prices USING (name)
UNION ALL
SELECT (SELECT coalesce(max(item_id), 99999) FROM saved) + row_number() OVER (ORDER BY name),
       name, avg_price, 'new'
FROM prices ANTI JOIN saved USING (name)
