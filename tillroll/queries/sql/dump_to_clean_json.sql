SELECT ticket_id, mall, purchase_date, client,
       coalesce([item FOR item IN items IF {{is_real_item}}], []) AS items
FROM {{documents}}
WHERE client IS NOT NULL AND purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30'
