SELECT row_number() OVER (ORDER BY row_id) AS place, row_id, try_cast(integers::HUGEINT * 2 AS BIGINT) AS doubled
FROM number_rows QUALIFY place <= 10
