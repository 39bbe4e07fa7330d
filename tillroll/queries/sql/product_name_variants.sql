-- DuckDB's edit distance counts bytes, so each character is first swapped for a one-byte stand-in.
WITH names AS (
    SELECT name, count(*) AS lines,
           trim(regexp_replace(
               translate(name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               ' +', ' ', 'g'), ' ') AS folded
    FROM purchase_history
    GROUP BY name
    HAVING length(folded) >= 8),
-- One edit leaves either the first or the last four characters alone.
candidates AS (
    SELECT a.name AS name_a, b.name AS name_b, a.lines AS lines_a, b.lines AS lines_b,
           a.folded AS one, b.folded AS two,
           list_distinct(string_split(a.folded || b.folded, '')) AS alphabet
    FROM names AS a JOIN names AS b
        ON a.name < b.name AND abs(length(a.folded) - length(b.folded)) <= 1
       AND (left(a.folded, 4) = left(b.folded, 4) OR right(a.folded, 4) = right(b.folded, 4)))
SELECT name_a, name_b,
       levenshtein(
           array_to_string(
               [chr(list_position(alphabet, c)) FOR c IN string_split(one, '')], ''),
           array_to_string(
               [chr(list_position(alphabet, c)) FOR c IN string_split(two, '')], '')
       )::INTEGER AS distance,
       lines_a, lines_b
FROM candidates
WHERE distance <= 1
