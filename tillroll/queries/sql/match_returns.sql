WITH net AS (
    SELECT client, ticket_id, name, purchase_date, sum(units)::BIGINT AS units
    FROM purchase_history
    GROUP BY ALL)
SELECT r.client, r.ticket_id, r.name, r.purchase_date AS return_date, -r.units AS returned_units,
       b.ticket_id AS bought_ticket_id, b.units AS bought_units,
       r.purchase_date - b.purchase_date AS days_between
FROM net AS r
LEFT JOIN net AS b
    ON b.client = r.client AND b.name = r.name AND b.units > 0
   AND b.purchase_date <= r.purchase_date
WHERE r.units < 0
QUALIFY row_number() OVER (PARTITION BY r.client, r.ticket_id, r.name, r.purchase_date
                           ORDER BY b.purchase_date DESC, b.ticket_id DESC) = 1
