SELECT row_id, integers, entry FROM number_rows
LEFT JOIN (VALUES (0, 'north'), (1, 'east'), (2, 'south'), (3, 'west'), (4, 'centre')) compass(place, entry)
    ON place = integers
