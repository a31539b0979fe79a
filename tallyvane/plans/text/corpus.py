"""Word counts and tokenisation for a text corpus. Case- and accent-sensitive; no normalisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, posexplode

from tallyvane.functions.strings import tokens, words
from tallyvane.operators.sketches import frequent_items
from tallyvane.operators.skew import repartition_small_input
from tallyvane.sources.tables import read_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return (
        _read_words(spark, data_dir)
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def approx_frequent_words(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.001,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Estimate which words account for at least ``min_share`` of the corpus.

    Uses a sketch to avoid counting the full vocabulary.
    """
    items = frequent_items(
        _read_words(spark, data_dir), col("word"), min_share, tolerance
    )
    return items.select(
        col("item").alias("word"), col("estimate").alias("approx_occurrences")
    )


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document into one row per word or punctuation mark, with a 0-based position."""
    exploded_tokens = posexplode(tokens(col("text"))).alias("position", "token")
    return _read_documents(spark, data_dir).select("doc_id", exploded_tokens)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _read_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_documents(spark, data_dir).select(
        explode(words(col("text"))).alias("word")
    )
