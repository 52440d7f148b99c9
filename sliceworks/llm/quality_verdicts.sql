WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM parts
),
windows AS (
    SELECT
        *,
        word = lag(word) OVER in_order AS echoes,
        string_agg(word, ' ') OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT *, place + 7 <= n_words AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS opens_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS in_repeat
    FROM repeats
),
word_counts AS (
    SELECT
        doc_id,
        sum(length(word)) AS word_chars,
        count(*) FILTER (in_repeat) AS n_repeat_words,
        count(*) FILTER (echoes) AS n_echo_words,
        count(*) FILTER (regexp_matches(word, '\p{L}')) AS n_letter_words
    FROM covered
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(word_chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_echo_words, 0) AS n_echo_words,
        coalesce(n_letter_words, 0) AS n_letter_words,
        len(regexp_extract_all(whole, '!')) AS n_exclamations
    FROM parts LEFT JOIN word_counts USING (doc_id)
),
ledger AS (
    SELECT
        *,
        (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
        + 16 * (100 * n_echo_words > 20 * n_words)::BIGINT
        + 32 * (100 * n_letter_words < 70 * n_words)::BIGINT
        + 64 * (word_chars < 2 * n_words)::BIGINT
        + 128 * (word_chars > 15 * n_words)::BIGINT
        + 256 * (100 * n_exclamations > 25 * n_words)::BIGINT AS failed_rules
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_rules & 3 <> 0 AS base_failed,
    failed_rules = 0 AS kept,
    failed_rules
FROM ledger
