WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, place, list(word) OVER five AS five_words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n_words
    FROM (FROM windows WHERE len(five_words) = 5
          QUALIFY count(*) OVER (PARTITION BY row_no, five_words) > 1), range(5) steps(step)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(list_distinct(words)) AS n_distinct_words,
           coalesce(repeats.n_words, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]+', '', 'g')) AS n_letters,
           length(regexp_replace(body, '[^A-Z]+', '', 'g')) AS n_capitals,
           length(regexp_replace(body, '[^#*$$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[^!]+', '', 'g')) AS n_exclamations
    FROM split LEFT JOIN repeats USING (row_no)
), ledger AS (
    SELECT *,
           (n_words < 10)::BIGINT
           + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 20 * n_words)::BIGINT
           + 8 * (2 * n_capitals > n_letters)::BIGINT
           + 16 * (2 * n_letters < word_chars)::BIGINT
           + 32 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
           + 64 * (word_chars < 3 * n_words OR word_chars > 12 * n_words)::BIGINT
           + 128 * (10 * n_distinct_words < least(n_words, 2000))::BIGINT
           + 256 * (100 * n_exclamations > 20 * n_words)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures % 4 > 0 AS base_failed, failures % 32 = 0 AND bit_count(failures) <= 1 AS kept,
       failures, 2 AS policy_version
FROM ledger
