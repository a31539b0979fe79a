"""Fixtures for the corpus operators."""

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def corpus(frame) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition corpora with extra columns to expose name collisions."""

    def make_corpus(
        rows: Sequence[Sequence], columns: str = DOCUMENT_SCHEMA
    ) -> DataFrame:
        conflicting_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
        return frame(rows, columns).repartition(3).select("*", *conflicting_cols)

    return make_corpus
