"""Curriculum-based mixing of data sources in pure Spark SQL.

A source's *schedule* lists its weight at evenly spaced points from the start of training to the
end, linearly interpolated in between. The integral of the schedule is the source's overall weight.
Its cumulative integral gives the number of words to draw from the source up to each point, and
inverting it gives every document its position in the training order.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyvane.llm.documents import (
    document_key,
    let,
    deduplicate_by_key,
    save,
    text_or_empty,
    word_count,
)
from tallyvane.operators.ordering import assign_ids
from tallyvane.operators.skew import lookup_join, summary_join
from tallyvane.session import shuffle_partitions

Schedule = Sequence[float]

# Each source is split into about this many slices per shuffle partition for its running total.
_SLICES_PER_PARTITION = 2


@dataclass(frozen=True)
class Curriculum:
    """Per-source sampling schedules and size limits for a training mix.

    ``schedules`` maps source names to schedules; unlisted sources are excluded. A plain list is
    assigned round-robin to the sources in code-point order, with null last.

    The mix holds ``volume`` times the corpus's word count. Each source is capped at ``max_epochs``
    times its own word count, and any shortfall is redistributed among the others by weight.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        is_mapping = isinstance(self.schedules, Mapping)
        schedules = list(self.schedules.values() if is_mapping else self.schedules)
        if not schedules or any(
            not schedule or min(schedule) < 0 for schedule in schedules
        ):
            raise ValueError(
                "A curriculum needs schedules, each of one or more weights >= 0."
            )
        if self.volume <= 0 or self.max_epochs <= 0:
            raise ValueError("volume and max_epochs must be positive.")


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the sampling plan for every row, sorted by first position, with unsampled rows last.

    The columns are ``doc_id``, ``size`` (in words), the ``source_size`` and ``target`` of its
    source, ``taken`` (words sampled), ``source``, and ``positions``: the training progress, between
    0 and 1, at each occurrence of the document.

    Each source is read in the same seeded shuffle order every epoch. Documents are never split, so
    a source ends within half a document of its target. Null is treated as a regular source.
    Texts without words are never sampled, and duplicate rows count as separate documents.
    """
    by_first_position = get("positions", 0).asc_nulls_last()
    return (
        _build_plan(docs, curriculum)
        .orderBy(by_first_position, "doc")
        .select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size("positions")).alias("taken"),
            "origin.source",
            "positions",
        )
    )


def mix_documents(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return ``docs`` in training order, each row as many times as :func:`plan_mix` samples it."""
    plan = _build_plan(docs, curriculum).select(
        "doc", "origin", explode("positions").alias("position")
    )
    mixed = deduplicate_by_key(docs, document_key(), _origin()).join(
        plan.hint("merge"), ["doc", "origin"]
    )
    return mixed.orderBy("position", "doc").select("row.*")


def texts_in_written_order(mixed: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a zero-based ``sequence`` for a mix read from Parquet.

    Spark scans files in arbitrary order, so the training order must be recovered from file names.
    Rows that are not read directly from Parquet files have no such order and get a null sequence.
    """
    try:
        metadata = mixed.metadataColumn("_metadata")
        rows = mixed.select(
            "doc_id", "text", metadata["file_path"], metadata["row_index"]
        )
    except AnalysisException:
        return mixed.select("doc_id", "text", lit(None).cast("long").alias("sequence"))
    rows = rows.toDF("doc_id", "text", "file", "row")
    # One row per file. Part numbers can exceed their zero padding, so sort by path length first.
    files = rows.groupBy("file").agg((F.max("row") + 1).alias("size"))
    file_offset = _exclusive_running_size(Window.orderBy(length("file"), "file")).alias(
        "earlier"
    )
    joined = summary_join(rows, files.select("file", file_offset), ["file"])
    return joined.select(
        "doc_id", "text", (col("earlier") + col("row")).alias("sequence")
    )


def _origin() -> Column:
    """Return the source as a null-safe join key that sorts nulls last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("unknown"), source.alias("source")).alias(
        "origin"
    )


def _build_plan(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    sizes = docs.select(
        document_key(), _origin(), word_count(text_or_empty()).alias("size")
    )
    # Slices are ranges of the shuffled order, so the slice count does not affect the result.
    bits = (shuffle_partitions(docs.sparkSession) * _SLICES_PER_PARTITION).bit_length()
    sort_key = xxhash64(lit(curriculum.seed), "doc")
    sizes = save(sizes, "sizes").withColumns(
        {"draw": sort_key, "slice": shiftright(sort_key, 64 - bits)}
    )

    slices = save(
        sizes.groupBy("origin", "slice").agg(F.sum("size").alias("size")), "slices"
    )
    slice_offset = _exclusive_running_size(
        Window.partitionBy("origin").orderBy("slice")
    )
    offsets = slices.select("origin", "slice", slice_offset.alias("offset"))
    offsets = lookup_join(
        offsets, _compute_source_targets(slices, curriculum), ["origin"]
    )
    row_offset = _exclusive_running_size(
        Window.partitionBy("origin", "slice").orderBy("draw", "doc")
    )
    midpoints = sizes.join(offsets, ["origin", "slice"]).withColumn(
        "middle", col("offset") + row_offset + col("size") / 2
    )

    # Schedule each occurrence where the source's cumulative demand reaches the document's midpoint.
    epochs = sequence(lit(0), lit(math.ceil(curriculum.max_epochs) - 1))
    demands = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled = F.filter(
        demands, lambda demand: (demand < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled, lambda demand: _inverse_cdf(col("curve"), demand / col("target"))
    )
    columns = [
        "doc",
        "origin",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    ]
    return save(midpoints.select(*columns), "mix-plan")


def _exclusive_running_size(window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(running_window) - col("size")


def _compute_source_targets(slices: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``curve`` for each source."""
    sources = slices.groupBy("origin").agg(F.sum("size").alias("source_size"))
    schedules = curriculum.schedules
    if isinstance(schedules, Mapping):
        cases = [
            when(
                col("origin.source").eqNullSafe(name),
                _build_schedule_curve(schedules[name]),
            )
            for name in schedules
        ]
        curve = coalesce(*cases, _build_schedule_curve([0.0]))
    else:
        sources = assign_ids(sources, ["origin"], "number", start=0)
        curve = array(*map(_build_schedule_curve, schedules))[
            col("number") % len(schedules)
        ]
    sources = save(
        sources.select("origin", "source_size", curve.alias("curve")), "sources"
    )
    uncapped_target = col("curve.weight") * _solve_words_per_weight(sources, curriculum)
    return sources.withColumn(
        "target", least(uncapped_target, _max_source_words(curriculum))
    )


def _max_source_words(curriculum: Curriculum) -> Column:
    return col("source_size") * float(curriculum.max_epochs)


def _solve_words_per_weight(sources: DataFrame, curriculum: Curriculum) -> float:
    """Solve for words per unit weight by water-filling until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = (
            _max_source_words(curriculum) <= col("curve.weight") * words_per_weight
        )
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(when(~is_capped, col("curve.weight").cast("decimal(38,18)"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        remaining_words = (
            curriculum.volume * total_size - curriculum.max_epochs * capped_size
        )
        if remaining_words / float(uncapped_weight) <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / float(uncapped_weight)


def _build_schedule_curve(schedule: Schedule) -> Column:
    """Build a struct of knot ``rates``, cumulative ``areas`` at unit spacing, and the mean rate."""
    rates = [float(rate) for rate in schedule] * (2 if len(schedule) == 1 else 1)
    areas = [0.0, *accumulate((left + right) / 2 for left, right in pairwise(rates))]
    weight = areas[-1] / (len(rates) - 1)
    return struct(
        lit(rates).alias("rates"),
        lit(areas).alias("areas"),
        lit(weight).alias("weight"),
    )


def _inverse_cdf(curve: Column, fraction: Column) -> Column:
    """Return the position where a schedule's integral reaches ``fraction`` (> 0) of its total."""
    rates, areas = curve["rates"], curve["areas"]
    num_steps = size(rates) - 1
    target_area = fraction * areas[num_steps]

    def solve_position(step: Column) -> Column:
        residual = target_area - areas[step]
        slope = rates[step + 1] - rates[step]
        # Solve rate * x + slope * x^2 / 2 = residual, using the form that also holds for slope 0.
        end_rate = sqrt(
            greatest(rates[step] * rates[step] + 2 * slope * residual, lit(0.0))
        )
        return (step + 2 * residual / (rates[step] + end_rate)) / num_steps

    return let(
        size(F.filter(areas, lambda area: area < target_area)) - 1, solve_position
    )
