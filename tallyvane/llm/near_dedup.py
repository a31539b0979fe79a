"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from tallyvane.llm.batches import compute_columns
from tallyvane.llm.documents import (
    document_key,
    join_to_groups,
    select_documents,
    members,
    save,
    text_or_empty,
)
from tallyvane.llm.hamming import BITS, close_fingerprints, cluster_fingerprints

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42

# Number of shingle hashes to unpack into bits at a time.
_BLOCK_SHINGLES = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Every such link is found.

    A text with fewer words than a shingle counts as one shingle. A null text or one without words
    has fingerprint zero and is linked like any other. Duplicate rows are preserved.
    """
    return _find_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc.doc_id", "fingerprint", col("group.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one full row for the first document in each of the :func:`near_duplicate_groups`."""
    groups = _find_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.filter(col("doc") == col("group")).select("doc")
    return select_documents(docs, save(representatives, "first-documents"))


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a strict bitwise majority vote of the shingle hashes."""
    # bytes.lower() and bytes.split() only handle A-Z and the six ASCII whitespace characters.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _BLOCK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _BLOCK_SHINGLES].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Cluster documents, scanning the texts once and using one node per distinct fingerprint."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}.")

    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    inputs = [text_or_empty().cast("binary")]
    fingerprints = compute_columns(
        docs, [document_key()], inputs, hash_batch, "fingerprint long"
    )
    fingerprints = save(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc").alias("node"), members()
    )
    distinct = save(distinct, "distinct-fingerprints")
    candidates = close_fingerprints(distinct, max_distance).distinct()
    nodes = save(distinct.join(candidates, "fingerprint", "left_semi"), "nodes")
    groups = (
        distinct.join(
            cluster_fingerprints(nodes, max_distance).drop("node"),
            "fingerprint",
            "left",
        )
        .filter((col("members") > 1) | col("group").isNotNull())
        .select("fingerprint", coalesce("group", "node").alias("group"), "members")
    )
    return join_to_groups(fingerprints, groups, ["fingerprint"], "left").select(
        "doc", "fingerprint", coalesce("group", "doc").alias("group")
    )
