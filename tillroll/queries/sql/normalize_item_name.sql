SELECT seq, item_no, translate(name, ',()[]', '.') AS name FROM {{items}}
