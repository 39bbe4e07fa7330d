SELECT item_id, arg_min(name, line_no) AS name FROM {{catalog_lines}} GROUP BY item_id
