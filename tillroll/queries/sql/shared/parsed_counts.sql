-- Every line of the count file, with its numbers if it is well-formed.
WITH numbers AS (
    SELECT line_no,
           regexp_matches(line, '^[+-]?\d+ [+-]?\d+ [+-]?\d+( |$)') AS shaped,
           try_cast(split_part(line, ' ', 1) AS BIGINT) AS first,
           try_cast(split_part(line, ' ', 2) AS INTEGER) AS second,
           try_cast(split_part(line, ' ', 3) AS INTEGER) AS third
    FROM interaction_text)
SELECT line_no,
       shaped AND first IS NOT NULL AND second IS NOT NULL AND third IS NOT NULL AS well_formed,
       CASE WHEN well_formed THEN first END AS client,
       CASE WHEN well_formed THEN second::BIGINT END AS item_id,
       CASE WHEN well_formed THEN third::BIGINT END AS purchases
FROM numbers
