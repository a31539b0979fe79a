"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length, xxhash64

from tallyvane.llm.classifier import QualityModel, score_documents, train_quality_model
from tallyvane.llm.documents import text_or_empty
from tallyvane.llm.encoding import encode_documents
from tallyvane.llm.exact_dedup import exact_duplicate_groups
from tallyvane.llm.extraction import extract_main_text
from tallyvane.llm.line_dedup import remove_repeated_lines
from tallyvane.llm.mixing import Curriculum, plan_mix
from tallyvane.llm.near_dedup import near_duplicate_groups
from tallyvane.llm.passage_dedup import remove_repeated_passages
from tallyvane.llm.quality_rules import quality_report
from tallyvane.llm.sharding import assign_shards
from tallyvane.operators.skew import repartition_small_input
from tallyvane.sources.tables import read_table

# All sources start with equal weight. A third are then upweighted, a third are downweighted and
# the rest stay constant, giving overall weights of 3, 1 and 2.
CURRICULUM = Curriculum(
    [(2, 3.25, 3.5), (2, 0.75, 0.5), (2, 2, 2)], volume=1.5, max_epochs=2
)

_MODEL_NAME = "piece_bpe_32k.model"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(_read(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document is sampled into the training mix, and when."""
    return plan_mix(_read(spark, data_dir, "documents"), CURRICULUM)


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None, n_best: int = 4
) -> DataFrame:
    """Compute each document's n-best SentencePiece segmentations, with a round-trip check."""
    docs = _read(spark, data_dir, "documents")
    return encode_documents(docs, model_file or default_model_file(), n_best)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier, score each document and flag those in the holdout set."""
    scores = score_documents(
        _read(spark, data_dir, "documents"),
        train_default_quality_model(spark, data_dir),
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return remove_repeated_lines(_read(spark, data_dir, "documents"))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines and passages seen earlier in the corpus, and report their positions."""
    return remove_repeated_passages(_read(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which copy is kept."""
    return exact_duplicate_groups(_read(spark, data_dir, "documents"))


def rule_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and its quality filter result."""
    return quality_report(_read(spark, data_dir, "documents")).drop("rejected_by")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shuffled shards balanced by byte size; identical texts share a shard."""
    text = text_or_empty().cast("binary")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        # Add one byte for the separator after each document.
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("group"),
    )
    assignments = assign_shards(
        doc_sizes, col("group"), col("size"), col("doc_id"), shards
    )
    # Adding a shard moves every size-based boundary, so there is no stable value for grown_shard.
    return assignments.drop("group").withColumn("grown_shard", lit(None).cast("int"))


def train_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    labels = labels.select("doc_id", col("quality").alias("label"))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def default_model_file() -> str:
    """Return the path to the 32,000-piece SentencePiece model in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {_MODEL_NAME}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], _MODEL_NAME)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, table))
