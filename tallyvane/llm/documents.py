"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyvane.operators.skew import salted_join
from tallyvane.scratch import materialize
from tallyvane.session import session_settings

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target rows per salt bucket. Groups larger than this are salted when joined.
_PIECE_ROWS = 500_000

# Size of the prefilter bitmap, which is broadcast as at most 524,288 longs.
_SIEVE_BITS = 2**25

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Saved columns are mostly hashes, so Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary": "false",
}


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words returned by :func:`split_words`."""
    return size(split_words(text)).cast("long")


def document_key() -> Column:
    """Build ``doc``, a non-null key that identifies documents and sorts them by precedence."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and a non-null ``text`` for each row."""
    return docs.select(
        _cast_to_parquet_type(docs, document_key()), text_or_empty().alias("text")
    )


def deduplicate_by_key(docs: DataFrame, *keys: Column) -> DataFrame:
    """Deduplicate on the named ``keys``, returning them with the full record as a ``row`` struct.

    The result is partitioned for a join on those keys.
    """
    packed = docs.select(
        *(_cast_to_parquet_type(docs, key) for key in keys), struct("*").alias("row")
    )
    return packed.dropDuplicates(packed.columns[:-1])


def join_by_document(texts: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Sort-merge join ``texts`` to per-document ``results`` on ``doc``.

    The results are never broadcast: they grow with the corpus and compress so well that their file
    size greatly underestimates their size in memory.
    """
    return texts.join(results.hint("merge"), "doc", how)


def fetch_texts(
    texts: DataFrame, target_docs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run :func:`join_by_document` for ``target_docs``, dropping most others before the shuffle."""
    target_docs = save(target_docs, "wanted")
    return join_by_document(
        _prefilter_by_bitmap(texts, target_docs, ["doc"]), target_docs, how
    )


def join_to_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the ``groups`` aggregated from them, salting hot keys.

    ``groups`` must have a ``members`` count, which identifies hot keys without another pass. There
    is at most one hot key per 500,000 rows, which bounds the size of the broadcast key list.
    """
    groups = save(groups, "groups")
    group_size = col("members")
    hot_keys = groups.filter(group_size > _PIECE_ROWS).select(
        xxhash64(*keys).alias("_key_hash"),
        ceil(group_size / _PIECE_ROWS).cast("int").alias("_pieces"),
    )
    if how in ("inner", "left_semi"):
        rows = _prefilter_by_bitmap(rows, groups, keys)
    return salted_join(rows, groups.drop("members"), keys, hot_keys, how)


def select_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc`` in ``doc_keys``."""
    return join_by_document(
        deduplicate_by_key(docs, document_key()), doc_keys, "left_semi"
    ).select("row.*")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys_df`` on all its columns, prefiltering to reduce the shuffle."""
    return _prefilter_by_bitmap(rows, keys_df, keys_df.columns).join(
        keys_df, keys_df.columns, "left_semi"
    )


def members() -> Column:
    """Return the ``members`` count aggregate required by :func:`join_to_groups`."""
    return count("*").alias("members")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def save(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch space, with skew join handling and shuffle cleanup."""
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows, label)


def _prefilter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in ``keys_df`` before a shuffle, using a fixed-size bitmap.

    False positives increase at tens of millions of keys, which only affects performance.
    """
    bit_index = pmod(F.hash(*keys), _SIEVE_BITS)
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    is_set = (word_index == col("word")) & (mask.bitwiseAND(col("bits")) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def _cast_to_parquet_type(docs: DataFrame, key: Column) -> Column:
    """Cast ``key`` to its type when read from Parquet, so joins avoid a cast and extra shuffle."""
    (field,) = docs.select(key).schema.toNullable()
    return key.cast(field.dataType).alias(field.name)
