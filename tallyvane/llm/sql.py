"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_precedence AS keep_id,
    count(*) OVER (PARTITION BY body) AS group_size,
    row_number() OVER by_precedence = 1 AS kept, sha256(body) AS text_sha256
FROM bodies
WINDOW by_precedence AS (PARTITION BY body ORDER BY code_points DESC, doc_id)
"""

RULE_DECISIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest(list_transform(range(1, len(words) - 1),
            lambda i: words[i] || ' ' || words[i + 1] || ' ' || words[i + 2])) AS phrase
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (
        base_failed
        OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
        OR 10 * n_symbols > n_words
        OR (10 * n_dup_lines > 3 * len(lines)
            AND 10 * length(array_to_string(list_distinct(lines), ''))
                < 7 * length(array_to_string(lines, '')))
        OR 5 * len(list_filter(words, lambda w: NOT regexp_matches(w, '\p{L}'))) > n_words
        OR 2 * len(regexp_extract_all(body, '\p{Lu}{2,}')) > n_words
        OR 10 * len(list_filter(lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦▪]\s')))
            > 9 * len(lines)
        OR 10 * len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)\s*$')))
            > 3 * len(lines)
    ) AS kept
FROM measured
"""
