SELECT seq, item_no, client, ticket_id, name, units, amount, purchase_date, mall FROM {{items}}
