WITH elements AS (
    SELECT row_id, generate_subscripts(integers_arrays, 1) - 1 AS element_index,
        unnest(integers_arrays)::DOUBLE AS number
    FROM number_rows
)
SELECT row_id, element_index, len(integers_arrays) AS list_size, (number * number)::FLOAT AS squared
FROM number_rows LEFT JOIN elements USING (row_id)
