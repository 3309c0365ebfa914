SELECT line AS key, 1::BIGINT AS value FROM text_lines
