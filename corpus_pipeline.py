"""Pipeline that converts raw documents to token ids in training order.

Each stage takes a SparkSession, the previous stage's documents and the data directory. Stage output
is checkpointed to Parquet and read back by the next stage, so losing an executor only recomputes
work within one stage. Every stage except the last preserves all input columns, and every stage
returns an empty DataFrame for empty input.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyvane.llm import jobs
from tallyvane.llm.classifier import drop_low_quality
from tallyvane.llm.documents import save
from tallyvane.llm.encoding import encode_documents
from tallyvane.llm.exact_dedup import drop_exact_duplicates
from tallyvane.llm.mixing import mix_documents, texts_in_written_order
from tallyvane.llm.near_dedup import drop_near_duplicates
from tallyvane.session import build_session
from tallyvane.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents using a classifier trained on ``sf_dir``'s labels."""
    return drop_low_quality(docs, jobs.train_default_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null text as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice according to its source weight, and sort by training position."""
    return mix_documents(docs, jobs.CURRICULUM)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and add ``sequence``; null text yields no ids."""
    texts_df = texts_in_written_order(docs)
    return encode_documents(
        texts_df, jobs.default_model_file(), keep=["doc_id", "sequence"]
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = save(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded mix")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
