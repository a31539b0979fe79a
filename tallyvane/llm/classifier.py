"""Document quality classifier: a linear support vector machine over naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between good and bad documents (Wang and
Manning, "Baselines and Bigrams", 2012). The hinge loss is minimised by dual coordinate descent
(Hsieh et al., 2008), and probabilities are calibrated by Platt scaling on cross-validated margins.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from tallyvane.llm.batches import compute_columns, slices
from tallyvane.llm.documents import save, text_or_empty
from tallyvane.llm.ngrams import FEATURE_BITS, hashed_ngrams, deduplicate_features

THRESHOLD = 0.3

# Minimum document frequency. Ratios of rarer n-grams would mostly leak their documents' labels.
_MIN_DOC_COUNT = 4
_MIN_DOC_FRACTION = 0.002

_FOLDS = 4
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
_PRIOR_WEIGHT = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Selected n-gram features, their log-count ratios and weights, and calibration parameters."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality; 0 if null or without words."""

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index_lookup = self.places()
            for texts in batches:
                scores = [
                    self._probabilities(texts[row_slice], index_lookup)
                    for row_slice in slices(texts)
                ]
                yield pa.array(np.concatenate([np.zeros(0), *scores]))

        return quality(coalesce(text, lit("")).cast("binary"))

    def places(self) -> np.ndarray:
        """Build a lookup array from feature hash to index in ``features``, with -1 if absent."""
        index_lookup = np.full(1 << FEATURE_BITS, -1, np.int32)
        index_lookup[self.features] = np.arange(len(self.features))
        return index_lookup

    def margins(
        self, rows: np.ndarray, places: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Compute signed margins for ``num_docs`` documents from sparse row and feature indices."""
        values = self.ratios[places]
        norms = np.sqrt(np.bincount(rows, values * values, num_docs))
        dot_products = np.bincount(rows, values * self.weights[places], num_docs)
        return self.bias + dot_products / np.where(norms > 0, norms, 1.0)

    def _probabilities(self, texts: pa.Array, places: np.ndarray) -> np.ndarray:
        rows, features = hashed_ngrams(texts.to_pylist())
        has_words = np.zeros(len(texts), bool)
        has_words[rows] = True
        indices = places[features]
        in_vocab = indices >= 0
        margins = self.margins(
            *deduplicate_features(rows[in_vocab], indices[in_vocab]), len(texts)
        )
        return _sigmoid(self.slope * margins + self.intercept) * has_words


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_ngrams: int = 12_000_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Train on documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Training uses a pseudo-random sample of at most ``max_rows`` labelled documents with at most
    ``max_ngrams`` indicators in total (four bytes each). The result is independent of partitioning.

    Labels that are null, conflicting, missing an id or unmatched are ignored, as are texts without
    words. Duplicate texts count once. With no training data, every text containing a word scores
    0.5.
    """
    examples, signs = _collect_training_sample(docs, labels, max_rows, max_ngrams)
    folds = np.arange(len(signs)) % _FOLDS
    margins = np.zeros(len(signs))
    for fold in range(_FOLDS):
        train_rows = np.flatnonzero(folds != fold)
        model = _fit([examples[row] for row in train_rows], signs[train_rows], penalty)
        index_lookup = model.places()
        for row in np.flatnonzero(folds == fold):
            indices = _lookup_feature_indices(index_lookup, examples[row])
            margins[row] = model.margins(np.zeros_like(indices), indices, 1)[0]
    slope, intercept = _fit_sigmoid(margins, signs)
    return replace(_fit(examples, signs, penalty), slope=slope, intercept=intercept)


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row."""
    scored_df = docs.select("doc_id", model.score(col("text")).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving duplicates and all columns."""
    return docs.filter(model.score(col("text")) >= threshold)


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    signs: np.ndarray,
    scales: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias that minimise (|w|^2 + b^2) / 2 + ``penalty`` * total hinge loss.

    Each example is an array of feature indices whose L2-normalised ``scales`` form its vector. Each
    step solves exactly for one example's dual variable. A shrinking heuristic skips examples well
    on the correct side of the margin until the active set converges, then rechecks all examples.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = [0.0] * len(signs)
    norms = [float(np.linalg.norm(scales[features])) for features in examples]
    rng = np.random.default_rng(0)
    all_rows = list(range(len(signs)))
    active_rows, signs = all_rows, signs.tolist()
    for _ in range(_MAX_EPOCHS):
        max_violation, next_active_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            features, dual = examples[row], duals[row]
            values = scales[features] / (norms[row] or 1.0)
            gradient = signs[row] * (float(values @ weights[features]) + bias) - 1
            curvature = 2.0 if norms[row] else 1.0
            duals[row] = min(max(dual - gradient / curvature, 0.0), penalty)
            if step := (duals[row] - dual) * signs[row]:
                weights[features] += step * values
                bias += step
                max_violation = max(max_violation, abs(gradient))
            if duals[row] or gradient < _TOLERANCE:
                next_active_rows.append(row)
        if max_violation <= _TOLERANCE and len(active_rows) == len(all_rows):
            break
        active_rows = next_active_rows if max_violation > _TOLERANCE else all_rows
    return weights, bias


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_ngrams: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each sampled example's distinct features and label (1 or -1) to the driver."""
    sampled_labels_df = (
        labels.filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((F.min("label") + F.max("label") - 1).alias("sign"))
        .filter(col("sign") != 0)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # Broadcast the sampled labels (at most ``max_rows`` ids) to avoid shuffling the corpus.
    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    passthrough_cols = [xxhash64("text", "sign").alias("draw"), "sign"]
    input_cols = [col("text").cast("binary")]
    examples_df = compute_columns(
        labelled_df,
        passthrough_cols,
        input_cols,
        _extract_features,
        "features array<int>, size int",
    )
    examples_df = save(
        examples_df.filter(col("size") > 0).dropDuplicates(["draw"]), "examples"
    )

    sizes = examples_df.select("draw", "size").orderBy("draw").limit(max_rows).collect()
    running_totals = accumulate(row["size"] for row in sizes)
    sample_keys = [
        row["draw"] for row, total in zip(sizes, running_totals) if total <= max_ngrams
    ]
    sample = examples_df.filter(
        col("draw") <= sample_keys[-1] if sample_keys else lit(False)
    ).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    features = [feature_list.values.to_numpy() for feature_list in sample["features"]]
    return [features[row] for row in order], sample["sign"].to_numpy()[order].astype(
        np.int64
    )


def _extract_features(texts: pa.Array) -> list:
    rows, features = deduplicate_features(*hashed_ngrams(texts.to_pylist()))
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [pa.ListArray.from_arrays(offsets, features), np.diff(offsets)]


def _fit(
    examples: Sequence[np.ndarray], signs: np.ndarray, penalty: float
) -> QualityModel:
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for features, sign in zip(examples, signs):
        counts[int(sign > 0)][features] += 1
    vocab = np.flatnonzero(
        counts[0] + counts[1] >= max(_MIN_DOC_COUNT, _MIN_DOC_FRACTION * len(signs))
    )
    neg_counts, pos_counts = counts[:, vocab] + 1.0
    ratios = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    model = QualityModel(vocab, ratios, np.zeros(len(vocab)), 0.0)
    index_lookup = model.places()
    indexed_examples = [
        _lookup_feature_indices(index_lookup, features) for features in examples
    ]
    weights, bias = dual_coordinate_descent(indexed_examples, signs, ratios, penalty)
    return replace(model, weights=weights, bias=bias)


def _lookup_feature_indices(places: np.ndarray, features: np.ndarray) -> np.ndarray:
    indices = places[features]
    return indices[indices >= 0]


def _fit_sigmoid(margins: np.ndarray, signs: np.ndarray) -> tuple[float, float]:
    """Fit the Platt slope and intercept by Newton's method, weakly regularised towards 1 and 0."""
    num_pos = np.sum(signs > 0)
    num_neg = np.sum(signs < 0)
    targets = np.where(signs > 0, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = prior = np.array([1.0, 0.0])
    for _ in range(_MAX_EPOCHS):
        probs = _sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - targets) + _PRIOR_WEIGHT * (params - prior)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(1.0, np.abs(step).max())
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))
