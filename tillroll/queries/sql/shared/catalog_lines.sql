-- The well-formed lines of the catalog file.
SELECT line_no,
       try_cast(regexp_extract(line, '^([+-]?\d+) {5}', 1) AS INTEGER)::BIGINT AS item_id,
       regexp_replace(line, '^[+-]?\d+[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
FROM item_name_text
WHERE item_id IS NOT NULL AND name <> ''
