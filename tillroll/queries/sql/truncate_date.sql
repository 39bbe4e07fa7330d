SELECT seq, ticket_id, date_raw, purchase_date FROM {{tickets_with_day}}
