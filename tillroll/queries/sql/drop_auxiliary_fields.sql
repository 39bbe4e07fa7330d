SELECT seq, ticket_id,
       [CASE WHEN item IS NOT NULL THEN {name: item.name, units: item.units, amount: item.amount}
        END FOR item IN items] AS items
FROM tickets
