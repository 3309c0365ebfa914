SELECT row_id, integers, floats, try_cast(integers::HUGEINT * integers AS INTEGER) AS int_squared,
    NULL::INTEGER AS float_squared
FROM number_rows
