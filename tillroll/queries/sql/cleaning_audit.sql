SELECT mall,
       CASE WHEN client IS NULL THEN 'anonymous'
            WHEN purchase_date IS NULL THEN 'bad_date'
            WHEN purchase_date NOT BETWEEN DATE '2016-02-05' AND DATE '2016-11-30'
                THEN 'outside_window'
            WHEN name IS NULL OR units IS NULL OR amount IS NULL THEN 'incomplete'
            WHEN contains(name, 'None') THEN 'placeholder'
            WHEN units = 0 THEN 'zero_units'
            ELSE 'kept' END AS outcome,
       count(*) AS item_count,
       count(DISTINCT ticket_id) AS ticket_count,
       coalesce(sum(amount), 0) AS amount
FROM {{items}}
GROUP BY mall, outcome
