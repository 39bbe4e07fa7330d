SELECT seq, ticket_id, client, purchase_date
FROM {{tickets_with_day}}
WHERE purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30'
