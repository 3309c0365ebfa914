SELECT line_id, line FROM text_lines WHERE contains(line, 'spark')
