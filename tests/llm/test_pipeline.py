"""End-to-end pipeline tests and tests for behaviour shared by all operators."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id, when

import corpus_pipeline
from tallyvane.llm import documents, jobs
from tallyvane.llm.documents import join_to_groups, members, save
from tallyvane.llm.encoding import decode_documents, encode_documents
from tallyvane.llm.exact_dedup import exact_duplicate_groups
from tallyvane.llm.passage_dedup import remove_repeated_passages
from tallyvane.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_prose,
    replace_random_words,
)

NATIVE_JOBS = [
    jobs.source_mix,
    jobs.texts_without_repeated_lines,
    jobs.rule_decisions,
    jobs.balanced_shards,
]
OTHER_JOBS = [
    jobs.near_duplicates,
    jobs.page_texts,
    jobs.piece_encodings,
    jobs.quality_scores,
    jobs.texts_without_repeated_passages,
    jobs.exact_duplicates,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-documents")
    for table in ("documents", "labels", "pages"):
        read_table(spark, small_dir, table).limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = as_tuples(
        labelled_df.select("doc_id", "text", "source", "quality").orderBy("doc_id")
    )
    original_id, text, *_ = max(
        (row for row in rows if row[3]), key=lambda row: len(row[1])
    )
    injected_rows = [
        (10**12, text, None, 1),
        (10**12 + 1, replace_random_words(text, 0), None, 1),
        (None, None, None, 0),
    ]
    docs_df = corpus(
        [*rows, *rows[:5], *injected_rows],
        "doc_id long, text string, source string, good int",
    )
    columns, counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        previous_df, docs_df = docs_df, save(stage(spark, docs_df, sample_dir), name)
        counts[name] = Counter(row[0] for row in as_tuples(docs_df.select("doc_id")))

    filtered, exact, near, mixed, encoded = counts.values()
    assert len(set(filtered) ^ {row[0] for row in rows + injected_rows if row[3]}) <= 4
    assert set(near) < set(exact) < set(filtered) and set(mixed) < set(near)
    assert max(exact.values()) == 1 and max(mixed.values()) == 2 and encoded == mixed
    assert (
        [filtered[10**12], exact[10**12]]
        == [exact[10**12 + 1], near[10**12 + 1]]
        == [1, 0]
    )
    assert near[original_id] == 1
    assert {row[4:] for row in as_tuples(previous_df)} == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }
    assert_rows(
        docs_df.select("sequence"), [(index,) for index in range(mixed.total())]
    )
    decoded_df = decode_documents(docs_df, jobs.default_model_file())
    assert_rows(decoded_df, as_tuples(previous_df.select("doc_id", "text")))


@pytest.mark.parametrize("job", OTHER_JOBS)
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_job_handles_empty_input_without_python_udfs_or_cross_joins(
    spark, empty_corpus_dir, monkeypatch, job
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    result_df = job(spark, empty_corpus_dir)
    assert result_df.collect() == []
    for df in [*written_dfs, result_df]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_skewed_join_key_is_spread_across_partitions(spark, cluster_like, monkeypatch):
    monkeypatch.setattr(documents, "_PIECE_ROWS", 100)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    skewed_df = spark.range(9000, numPartitions=30).withColumn("key", key)
    joined_df = join_to_groups(
        skewed_df, skewed_df.groupBy("key").agg(members()), ["key"]
    )
    rows = as_tuples(joined_df.select("key", spark_partition_id()))
    hot_key_counts = Counter(partition_id for key, partition_id in rows if key == -1)
    assert (
        len(rows) == 9000 and max(hot_key_counts.values()) < hot_key_counts.total() / 3
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    docs_df = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xff").cast("string"))
    )
    assert_rows(remove_repeated_passages(docs_df).select("text"), [("a�",)])
    encoded_df = encode_documents(docs_df, jobs.default_model_file())
    assert_rows(decode_documents(encoded_df, jobs.default_model_file()), [(0, "a�")])


@pytest.mark.parametrize("operator", [exact_duplicate_groups, remove_repeated_passages])
def test_task_retries_do_not_change_result(corpus, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of an executor.")

    df = corpus([(n, generate_prose(n % 7, 60)) for n in range(30)]).select(
        "doc_id", "text"
    )
    assert_rows(
        operator(df.mapInArrow(fail_first_attempt, df.schema)), as_tuples(operator(df))
    )
