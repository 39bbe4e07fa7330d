SELECT item_id, name FROM {{catalog_lines}}
