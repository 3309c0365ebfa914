SELECT term, count(*) FILTER (feed = 'x') AS x_count, count(*) FILTER (feed = 'y') AS y_count
FROM term_pairs WHERE term IS NOT NULL AND feed IN ('x', 'y') GROUP BY term
