SELECT seq, item_no, client, ticket_id, name, units, amount, amount::DOUBLE / units AS unit_price,
       purchase_date, mall
FROM {{lines}}
