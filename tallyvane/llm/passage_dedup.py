"""Remove duplicate lines, paragraphs and long passages, and report their original offsets.

Each text is split into normalised units, which are grouped by digest across the corpus. The first
occurrence of each unit is kept and the rest are removed.

Line and paragraph units miss passages pasted into the middle of a line, so a second kind of unit
uses content-defined boundaries. Every window of ``passage_words`` words has an *anchor*
(minimizer): its leftmost half-length window with the smallest hash. Windows with the same anchor
position form one unit. Identical windows have equal anchors and are never in the same unit, so only
distinct units that share an anchor need to be compared window by window.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, inline, lit, struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyvane.llm.batches import compute_columns, sanitize_utf8
from tallyvane.llm.documents import (
    fetch_texts,
    select_keyed_texts,
    join_to_groups,
    join_by_document,
    members,
    save,
)

UNITS = ("line", "paragraph")

# A unit covers the word range [``start``, ``stop``). Its anchor and digest form a 128-bit content
# key, and ``turn`` breaks ties between identical units in the same document.
_FIELDS = ("anchor", "digest", "start", "stop", "turn")
_CONTENT_KEYS = ["anchor", "digest"]

# The rolling hash needs a base that is invertible modulo 2^64, which holds for any odd number.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_unit_words: int = 1,
    passage_words: int | None = 50,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_words`` and ``removed_spans`` per row.

    Words are split on ASCII whitespace and compared ignoring case and spacing. This removes:

    - each ``unit`` (a line, or a paragraph delimited by blank lines) of at least ``min_unit_words``
      words that already occurred in the same or an earlier document, and
    - each sequence of at least ``passage_words`` words that also starts at an earlier position in
      the same or an earlier document. Occurrences may overlap, so a phrase repeated back to back
      for that long is reduced to one copy. Pass None to disable this check.

    ``removed_spans`` are half-open (``start``, ``end``) code point ranges in the original text.
    Each includes the whitespace on one side, and deleting them yields the output text.

    Null, empty and fully duplicated texts produce an empty string. Rows with the same id and text
    are treated as one document and get the same result.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit}.")
    if min_unit_words < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("min_unit_words and passage_words must be positive.")

    def extract_all_units(text: str) -> Iterator[np.ndarray]:
        casefolded = text.casefold().encode()
        hashes = _hash_words(casefolded)
        yield _extract_line_or_paragraph_units(casefolded, hashes, unit, min_unit_words)
        if passage_words and len(hashes) >= passage_words:
            yield _extract_window_units(hashes, passage_words, single=False)

    def extract_single_windows(text: str, spans: list[dict]) -> Iterator[np.ndarray]:
        hashes = _hash_words(text.casefold().encode())
        for span in spans:
            span_hashes = hashes[span["start"] : span["stop"]]
            yield _extract_window_units(
                span_hashes, passage_words, single=True, offset=span["start"]
            )

    texts = select_keyed_texts(docs)
    units = _materialize_units(texts, extract_all_units)
    candidates = save(_filter_shared_anchors(units), "suspect-units")
    flagged = _flag_duplicates(candidates)
    duplicates = flagged.filter("repeat")
    if passage_words:
        overlapping = _filter_shared_anchors(flagged.filter(~col("repeat")))
        windows = _materialize_units(
            fetch_texts(texts, _collect_spans(overlapping)), extract_single_windows
        )
        duplicates = duplicates.unionByName(_flag_duplicates(windows).filter("repeat"))
    return compute_columns(
        join_by_document(texts, save(_collect_spans(duplicates), "spans"), "left"),
        ["doc.doc_id"],
        [sanitize_utf8(col("text")), col("spans")],
        lambda texts, spans: zip(
            *map(_remove_spans, texts.to_pylist(), spans.to_pylist())
        ),
        "text string, removed_words long, removed_spans array<struct<start: long, end: long>>",
    )


def _materialize_units(
    df: DataFrame, extract: Callable[..., Iterator[np.ndarray]]
) -> DataFrame:
    """Apply ``extract`` to each text and any extra columns, and materialize one row per unit."""

    def extract_batch(*columns: pa.Array) -> list[pa.Array]:
        rows = zip(*(column.to_pylist() for column in columns))
        units_per_row = [np.concatenate(list(extract(*row))) for row in rows]
        offsets = np.cumsum([0, *map(len, units_per_row)])
        units = pa.StructArray.from_arrays(
            list(np.concatenate(units_per_row).T), _FIELDS
        )
        return [pa.ListArray.from_arrays(offsets, units)]

    inputs = [sanitize_utf8(col("text")), *map(col, df.drop("doc", "text").columns)]
    fields = ", ".join(f"{name}: long" for name in _FIELDS)
    doc_units = compute_columns(
        df, ["doc"], inputs, extract_batch, f"units array<struct<{fields}>>"
    )
    return save(doc_units.select("doc", inline("units")), "units")


def _filter_shared_anchors(units: DataFrame) -> DataFrame:
    shared_anchors = units.groupBy("anchor").agg(members()).filter(col("members") > 1)
    return join_to_groups(units, shared_anchors, ["anchor"], "left_semi")


def _flag_duplicates(units: DataFrame) -> DataFrame:
    """Add a ``repeat`` flag that is true for units that duplicate an earlier one."""
    sort_key = struct("doc", "turn")
    groups = units.groupBy(*_CONTENT_KEYS).agg(
        F.min(sort_key).alias("earliest"), members()
    )
    joined = join_to_groups(
        units, groups.filter(col("members") > 1), _CONTENT_KEYS, "left"
    )
    is_duplicate = coalesce(sort_key != col("earliest"), lit(False))
    return save(
        joined.select("doc", "anchor", "start", "stop", is_duplicate.alias("repeat")),
        "units",
    )


def _collect_spans(units: DataFrame) -> DataFrame:
    return units.groupBy("doc").agg(collect_set(struct("start", "stop")).alias("spans"))


def _hash_words(casefolded: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, casefolded.split()), np.uint64)


def _extract_line_or_paragraph_units(
    casefolded: bytes, hashes: np.ndarray, unit: str, min_words: int
) -> np.ndarray:
    """Return one unit per line or paragraph with at least ``min_words`` words."""
    word_counts = np.array(
        [len(line.split()) for line in casefolded.split(b"\n")] + [0]
    )
    stops = (
        np.cumsum(word_counts)
        if unit == "line"
        else np.cumsum(word_counts)[word_counts == 0]
    )
    starts = np.concatenate([[0], stops[:-1]])
    long_enough = stops - starts >= min_words
    starts, stops = starts[long_enough], stops[long_enough]
    digests = b"".join(
        xxh3_128_digest(hashes[start:stop]) for start, stop in zip(starts, stops)
    )
    digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return np.column_stack([digest_halves, starts, stops, starts])


def _extract_window_units(
    hashes: np.ndarray, width: int, single: bool, offset: int = 0
) -> np.ndarray:
    """Return one unit per run of windows sharing an anchor position, or per window if ``single``."""
    window_hashes = _rolling_hashes(hashes, width)
    half_hashes = _rolling_hashes(hashes, (width + 1) // 2)
    anchors = sliding_window_view(half_hashes, len(window_hashes)).min(axis=0)
    # A run ends when its anchor leaves the window, even if the next anchor has the same hash.
    anchor_changed = (anchors[1:] != anchors[:-1]) | (
        half_hashes[: len(window_hashes) - 1] == anchors[:-1]
    )
    boundaries = np.flatnonzero(
        np.concatenate([[True], anchor_changed | single, [True]])
    )
    first_windows = boundaries[:-1]
    last_windows = boundaries[1:] - 1
    digests = np.add.reduceat(window_hashes, first_windows)
    starts = first_windows + offset
    stops = last_windows + offset + width
    return np.column_stack([anchors[first_windows], digests, starts, stops, starts])


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash for each window of ``width`` consecutive words."""
    num_words = len(hashes)
    prefix_sums = np.zeros(num_words + 1, np.uint64)
    np.cumsum(
        hashes * np.full(num_words, _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(
        num_words - width + 1, _HASH_BASE_INVERSE, np.uint64
    ).cumprod()
    window_hashes = (prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers
    return (window_hashes ^ window_hashes >> np.uint64(32)).view(np.int64)


def _remove_spans(
    text: str, spans: list[dict] | None
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove word ``spans``; return the text, removed word count and removed character ranges."""
    if not spans:
        return text, 0, []
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_starts, word_ends = _true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )
    remove_mask = np.zeros(len(word_starts), bool)
    for span in spans:
        remove_mask[span["start"] : span["stop"]] = True
    gap_starts = [0, *word_ends]
    gap_ends = [*word_starts, len(text)]
    removed_ranges = []
    for first, stop in zip(*_true_runs(remove_mask)):
        start, end = gap_starts[first], gap_ends[stop]
        if first > 0 and stop < len(remove_mask):
            # Keep the whitespace on whichever side has more line breaks.
            if text.count("\n", start, gap_ends[first]) >= text.count(
                "\n", gap_starts[stop], end
            ):
                start = gap_ends[first]
            else:
                end = gap_starts[stop]
        removed_ranges.append((start, end))
    boundaries = [
        0,
        *(boundary for char_range in removed_ranges for boundary in char_range),
        len(text),
    ]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text, int(remove_mask.sum()), removed_ranges


def _true_runs(mask: np.ndarray) -> tuple[list[int], list[int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return boundaries[::2], boundaries[1::2]
