WITH docs AS (${document_words}),
windows AS (
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS start,
                 unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
          FROM docs)
    WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(3) AS steps(step) GROUP BY doc_id
),
measures AS (
    SELECT doc_id, text, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed
            OR 4 * n_symbols > n_words
            OR 4 * n_dup_lines > 3 * len(lines)
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
            OR 2 * len(regexp_extract_all(text, '\p{Lu}')) > word_chars
            OR 2 * len(regexp_extract_all(text, '!')) > n_words
            OR 2 * len(regexp_extract_all(text, '[^\pL\pM\x20\x09-\x0D]')) > word_chars) AS kept
FROM measures
