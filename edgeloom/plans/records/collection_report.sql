SELECT
    (SELECT count(*) FROM text_lines) AS line_count,
    (SELECT count(*) FROM text_lines WHERE contains(line, 'spark')) AS spark_lines,
    (SELECT count(*) FROM text_lines) AS pair_count,
    (SELECT line FROM text_lines ORDER BY line_id LIMIT 1 OFFSET 2) AS third_line,
    (SELECT sum(integers) FROM number_rows)::DECIMAL(38, 0) AS integer_sum,
    (SELECT 10 + coalesce(sum(integers), 0) FROM number_rows)::DECIMAL(38, 0) AS side_total,
    (SELECT count(*) FROM term_pairs x JOIN term_pairs y USING (term)
        WHERE x.feed = 'x' AND y.feed = 'y') AS joined_pairs
