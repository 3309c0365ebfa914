SELECT row_id, integers, (10 + coalesce(sum(integers) OVER (), 0))::DECIMAL(38, 0) AS side_total FROM number_rows
