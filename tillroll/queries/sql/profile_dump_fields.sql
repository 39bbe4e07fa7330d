WITH ticket_dump AS (
    SELECT 0 AS file_id, string_agg(text, chr(10) ORDER BY piece_no) AS body FROM long_dump),
documents AS MATERIALIZED {{document_json}},
objects AS (
    SELECT 'ticket' AS level, json AS object FROM documents
    UNION ALL
    SELECT 'item', unnest(json_extract(json, '$.items[*]')) FROM documents),
kinds AS (
    SELECT level, field,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS kind,
           count(*) AS occurrences, field IN ('a_data', 'n_a_data', 'DtoMV') AS unused
    FROM (SELECT level, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS type
          FROM objects)
    GROUP BY ALL),
sorted AS (
    SELECT list_sort(list(DISTINCT field)) AS keys FROM kinds WHERE level = 'item' AND NOT unused)
SELECT level, field, kind, occurrences,
       CASE WHEN unused THEN 'auxiliary'
            WHEN level = 'ticket' OR len(keys) < 3 THEN NULL
            WHEN field = keys[1] THEN 'name'
            WHEN field = keys[-2] THEN 'units'
            WHEN field = keys[-1] THEN 'amount' END AS role
FROM kinds, sorted
