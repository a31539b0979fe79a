"""DuckDB reference queries that the tests use to validate the text jobs."""

WORD_COUNTS = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(replace(text, '.', ''), ' ')) AS word FROM documents) GROUP BY word
"""

TOKENS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[\pL\pM\pN]+|[^\pZ\t\n\v\f\r\x{85}]') AS tokens
    FROM documents)
SELECT doc_id, unnest(range(len(tokens)))::INTEGER AS position, unnest(tokens) AS token FROM split
"""
