WITH bodies AS (SELECT doc_id, coalesce(text, '') AS body FROM documents),
split AS (
    SELECT *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM bodies
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS content
    FROM places WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
judged AS (SELECT *, count(content) OVER (PARTITION BY doc_id, content) > 1 AS repeats FROM windows),
covered AS (
    SELECT doc_id FROM judged QUALIFY bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
),
repeated AS (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 100 * n_symbols <= 10 * n_words
        AND 100 * n_dup_lines <= 50 * len(lines)
        AND 100 * len(regexp_extract_all(body, '\p{Lu}\p{Lu}+')) <= 30 * n_words
        AND 100 * len(regexp_extract_all(body, '\p{L}[^\x20\x09-\x0D]*')) >= 80 * n_words AS kept
FROM split LEFT JOIN repeated USING (doc_id)
