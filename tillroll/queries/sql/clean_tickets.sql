SELECT seq, ticket_id, mall, purchase_date, client,
       coalesce([{name: item.name, units: item.units, amount: item.amount}
                 FOR item IN items IF {{is_real_item}}], []) AS items
FROM {{tickets_with_day}}
WHERE client IS NOT NULL AND purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30'
