"""Part-of-speech tagging with a pretrained model installed on the executors."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tallyvane.operators.skew import repartition_small_input

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a batch of texts to the (token, tag) pairs for each text.
Tagger = Callable[[Sequence[str]], Iterable[Sequence[tuple[str, str]]]]

_TAGGED_TOKENS_TYPE = pa.list_(
    pa.struct([("token", pa.string()), ("tag", pa.string())])
)


def load_spacy_tagger(model: str = "en_core_web_sm") -> Tagger:
    """Load a spaCy model and return a tagger that uses it. spaCy is an optional dependency."""
    try:
        import spacy
    except ImportError as exc:
        raise ImportError("Tagging needs spaCy and a model on every executor.") from exc
    nlp = spacy.load(model, disable=["parser", "ner"])
    # The length limit caps parser and NER memory use, and both components are disabled.
    nlp.max_length = sys.maxsize
    return lambda texts: (
        [(token.text, token.pos_) for token in doc] for doc in nlp.pipe(texts)
    )


def tag_documents(
    documents: DataFrame, load_tagger: Callable[[], Tagger] = load_spacy_tagger
) -> DataFrame:
    """Return ``doc_id``, ``position``, ``token`` and ``tag`` for each token in ``text``.

    Each task loads the model once and tags its documents in batches.
    """

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = load_tagger()
        for batch in batches:
            tagged = pa.array(
                list(tagger(batch["text"].to_pylist())), _TAGGED_TOKENS_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "tagged": tagged})

    texts = repartition_small_input(
        documents.select("doc_id", "text").filter(col("text").isNotNull())
    )
    return (
        texts.mapInArrow(
            tag_batches,
            "doc_id bigint, tagged array<struct<token: string, tag: string>>",
        )
        .select("doc_id", posexplode("tagged").alias("position", "entry"))
        .select("doc_id", "position", "entry.*")
    )
