WITH lines AS MATERIALIZED (
    SELECT *, coalesce(ticket_id, 'null') AS ticket
    FROM {{dump_lines}} WHERE purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30'),
clients AS (
    SELECT DISTINCT client FROM {{documents}}
    WHERE client IS NOT NULL AND purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30'),
stats AS (SELECT 99999 + row_number() OVER (ORDER BY name) AS item_id, * FROM {{product_totals}}),
merged AS (
    SELECT client, ticket_id, ticket, name, item_id, sum(lines.units) AS units,
           sum(amount) AS amount
    FROM lines JOIN stats USING (name)
    GROUP BY ALL),
priced AS (
    SELECT name, sign(amount) * sign(units)
                 * (((abs(amount)::DECIMAL(38,2) * 2000000)::HUGEINT + abs(units))
                    // (2 * abs(units))) AS micros
    FROM lines),
described AS (
    SELECT [item_id::TEXT, name, avg_price::DECIMAL(18,2)::TEXT, units::TEXT, income::TEXT,
            times_purchased::TEXT] AS fields
    FROM stats),
files(file, line) AS (
    SELECT 'clients', concat_ws(' ', client, {{hash_of_client}}) FROM clients
    UNION ALL
    SELECT 'counts', concat_ws(' ', client, item_id, count(*)) FROM merged GROUP BY client, item_id
    UNION ALL
    SELECT 'lines', concat_ws('     ', client, ticket, name, units, amount, purchase_date,
                              coalesce(mall, 'null')) FROM lines
    UNION ALL
    SELECT 'narrow_lines', concat_ws('     ', client, ticket, name, units, amount) FROM lines
    UNION ALL
    SELECT 'prices', concat_ws('     ', name, micros::DECIMAL(30,0) * 0.000001) FROM priced
    UNION ALL
    SELECT 'ticket_items', concat_ws('     ', client, ticket, name, units, amount) FROM merged
    UNION ALL
    SELECT 'encoded_items', concat_ws('     ', client, item_id, units, amount) FROM merged
    UNION ALL
    SELECT unnest(['statistics', 'sales', 'priced_catalog', 'catalog']),
           unnest([array_to_string(fields[:n], '     ') FOR n IN [6, 5, 3, 2]])
    FROM described)
SELECT * FROM files WHERE NOT regexp_matches(line, '[\r\n]')
