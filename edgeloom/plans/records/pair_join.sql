SELECT term, x.amount AS x_amount, y.amount AS y_amount
FROM term_pairs x JOIN term_pairs y USING (term) WHERE x.feed = 'x' AND y.feed = 'y'
