SELECT DISTINCT client, {{hash_of_client}} AS client_hash
FROM {{tickets_with_day}}
WHERE client IS NOT NULL AND purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30'
