"""Encode documents as SentencePiece ids with n-best segmentations, and decode them."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, reverse, size

from tallyvane.llm.batches import compute_columns, sanitize_utf8
from tallyvane.llm.lattice import best_segmentations
from tallyvane.llm.vocabulary import Vocabulary

_ENCODED_SCHEMA = """
    token_ids array<int>,
    n_tokens long,
    score double,
    alternatives array<struct<
        score: double, edits: array<struct<start: int, length: int, token_ids: array<int>>>>>,
    round_trip boolean"""


def encode_documents(
    docs: DataFrame, model_file: str, n_best: int = 4, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each document with a SentencePiece model.

    Returns the ``keep`` columns plus ``token_ids``, ``n_tokens``, ``score``, ``alternatives`` and
    ``round_trip``.

    ``token_ids`` is the best segmentation of the whole text and ``score`` is the sum of its piece
    scores. An out-of-vocabulary character scores 10 below the lowest-scoring piece, as in
    SentencePiece. ``alternatives`` holds the next ``n_best - 1`` segmentations, best first. They
    differ from the best in only a few places, so they are stored as edits; use
    :func:`alternative_ids` to expand one. ``round_trip`` indicates whether decoding the ids
    reproduces the text. It is always true for a model with byte fallback and no normalisation,
    even if the text contains the model's whitespace marker.

    With a unigram model the results match SentencePiece's n-best output. A BPE model has no
    probabilities, so :meth:`Vocabulary.load` derives them from its ranks and penalises each
    deviation from its merges. The best path then matches SentencePiece's ids, except that a literal
    whitespace marker is encoded as bytes and user-defined symbols get no precedence over other
    pieces.

    The output has one row per input row, in the same order, and needs no shuffle. A null or empty
    text has no tokens, score 0 and no alternatives. Ties prefer longer trailing pieces.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be positive, not {n_best}.")
    vocabulary = Vocabulary.load(model_file)

    def encode(column: pa.Array) -> list:
        texts = column.to_pylist()
        prepared = [vocabulary.prepare(text) for text in texts]
        token_ids, scores, alternatives = best_segmentations(
            vocabulary, prepared, n_best
        )
        round_trip = [
            decoded == text
            for decoded, text in zip(vocabulary.decode(token_ids), texts)
        ]
        return [token_ids, token_ids.value_lengths(), scores, alternatives, round_trip]

    text = sanitize_utf8(col("text")).cast("binary")
    return compute_columns(docs, keep, [text], encode, _ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null lists, null ids and control ids produce no text, and invalid UTF-8 bytes become U+FFFD.
    An id outside the vocabulary raises an error, since it indicates the wrong model.
    """
    vocabulary = Vocabulary.load(model_file)

    def decode(token_ids: pa.Array) -> list[list[str]]:
        return [
            [text.decode(errors="replace") for text in vocabulary.decode(token_ids)]
        ]

    return compute_columns(
        encoded, ["doc_id"], [col("token_ids")], decode, "text string"
    )


def alternative_ids(token_ids: Column, alternative: Column) -> Column:
    """Reconstruct the full id list of an ``alternative`` by applying its edits to ``token_ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["token_ids"], suffix)

    return aggregate(reverse(alternative["edits"]), token_ids, apply_edit)
