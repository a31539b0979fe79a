"""Tests for line, paragraph and passage deduplication against a brute-force window search."""

import random
import re

import pytest

from tallyvane.llm import jobs
from tallyvane.llm.passage_dedup import remove_repeated_passages
from tallyvane.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    numbered,
    generate_prose,
    replace_random_words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SEPARATOR_PATTERNS = {"line": r"\n", "paragraph": r"\n[\x20\x09-\x0D]*\n"}


def compute_retained_words(
    rows, unit: str, min_words: int, width: int | None
) -> dict[int, list[str]]:
    seen_units = set()
    seen_windows = set()
    result = {}
    for doc_id, text in sorted(rows):
        words, removed_positions, pos = WORD_PATTERN.findall(text or ""), set(), 0
        casefolded = tuple(word.casefold() for word in words)
        for part in re.split(SEPARATOR_PATTERNS[unit], text or ""):
            unit_words = casefolded[pos : pos + len(WORD_PATTERN.findall(part))]
            if len(unit_words) >= min_words and unit_words in seen_units:
                removed_positions.update(range(pos, pos + len(unit_words)))
            seen_units.add(unit_words)
            pos += len(unit_words)
        windows = (
            [casefolded[i : i + width] for i in range(len(words) - width + 1)]
            if width
            else []
        )
        for pos, window in enumerate(windows):
            if window in seen_windows:
                removed_positions.update(range(pos, pos + width))
            seen_windows.add(window)
        result[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return result


def assert_dedup_matches_reference(cleaned_df, rows, *settings) -> None:
    expected = compute_retained_words(rows, *settings)
    originals = dict(rows)
    actual = as_tuples(cleaned_df)
    assert sorted(row[0] for row in actual) == sorted(expected)
    assert any(row[2] for row in actual)
    for doc_id, text, removed_words, spans in actual:
        original = originals[doc_id] or ""
        assert WORD_PATTERN.findall(text) == expected[doc_id]
        assert removed_words == len(WORD_PATTERN.findall(original)) - len(
            expected[doc_id]
        )
        for span in reversed(spans):
            original = original[: span["start"]] + original[span["end"] :]
        assert original == text


def test_job_matches_reference(spark, small_dir):
    rows = as_tuples(read_table(spark, small_dir, "documents").select("doc_id", "text"))
    cleaned_df = jobs.texts_without_repeated_passages(spark, small_dir)
    assert_dedup_matches_reference(cleaned_df, rows, "line", 1, 50)


@pytest.mark.parametrize(
    "settings", [("line", 2, 7), ("paragraph", 1, None), ("line", 3, 1)]
)
def test_small_alphabet_texts_match_reference(corpus, settings):
    rng = random.Random(2)
    separators = [" "] * 6 + ["\n", "\n \n", "\t", "\r\n"]

    def generate_text() -> str:
        return "".join(
            rng.choice("aAbé𝔘") + rng.choice(separators)
            for _ in range(rng.randint(0, 60))
        )

    rows = numbered(
        [*(generate_text() for _ in range(80)), *EDGE_CASE_TEXTS, "word " * 40]
    )
    assert_dedup_matches_reference(
        remove_repeated_passages(corpus(rows), *settings), rows, *settings
    )


def test_removes_frequent_passage_from_middle_of_lines(corpus, cluster_like):
    passage = generate_prose(1, 50)
    short_passage = generate_prose(2, 49)
    texts = [
        f"{generate_prose(n, n)} x{n} {passage} y{n} {short_passage} z{n}"
        for n in range(10, 50)
    ]
    rows = numbered(
        [
            *texts,
            *(
                replace_random_words(generate_prose(3, 400), seed, 3)
                for seed in range(10)
            ),
        ]
    )
    assert_dedup_matches_reference(
        remove_repeated_passages(corpus(rows)), rows, "line", 1, 50
    )


def test_removes_repeats_within_document_and_short_duplicate_lines(corpus):
    passage = generate_prose(1, 50)
    phrase = generate_prose(2, 7)
    rows = [
        (1, f"before {passage} between {passage} after"),
        (2, " ".join([phrase] * 20)),
        (3, "Read more\nfirst"),
        (4, "second\nread MORE"),
    ]
    assert_rows(
        remove_repeated_passages(corpus(rows)).drop("removed_spans"),
        [
            (1, f"before {passage} between after", 50),
            (2, phrase, 133),
            (3, "Read more\nfirst", 0),
            (4, "second", 2),
        ],
    )


def test_span_offsets_and_whitespace_match_hand_computed_values(corpus):
    rows = [
        *[(1, "a b c")] * 2,
        (2, "é𝔘\nA  b c\nend"),
        (3, "x a b c\ny"),
        (None, " a b c "),
    ]
    assert_rows(
        remove_repeated_passages(corpus(rows), min_unit_words=3, passage_words=3),
        [
            *[(1, "a b c", 0, [])] * 2,
            (2, "é𝔘\nend", 3, [{"start": 3, "end": 10}]),
            (3, "x\ny", 3, [{"start": 1, "end": 7}]),
            (None, "", 3, [{"start": 0, "end": 7}]),
        ],
    )


@pytest.mark.parametrize("settings", [("page", 1, 1), ("line", 0, 1), ("line", 1, 0)])
def test_rejects_invalid_settings(corpus, settings):
    with pytest.raises(ValueError):
        remove_repeated_passages(corpus([]), *settings)
