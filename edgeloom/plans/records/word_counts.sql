SELECT word, count(*) AS occurrences, count(DISTINCT line_id) AS line_count
FROM (SELECT line_id, unnest(regexp_split_to_array(line, '[ \t\r\n]')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
