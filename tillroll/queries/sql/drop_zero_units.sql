SELECT seq, item_no, name, units, amount FROM {{items}} WHERE units <> 0
