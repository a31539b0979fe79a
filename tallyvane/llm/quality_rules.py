"""Heuristic text quality filters for languages with space-separated words."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyvane.llm.cascade import (
    Rules,
    plan_rule_order,
    first_failed_rule,
    profile_rules,
)
from tallyvane.llm.documents import (
    WORD_PATTERN,
    let,
    text_or_empty,
    word_count,
    split_words,
)

Metrics = Mapping[str, Column]
RuleFactory = Callable[[Column, Metrics], Rules]

SAMPLE_ROWS = 2000

_WINDOW_WORDS = 3
_LOW_32_BITS_MASK = 2**32 - 1


def text_metrics(text: Column) -> dict[str, Column]:
    """Build the metric columns used by the rules. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: number of words and their total length in code points
    - ``n_symbols``: number of characters from the set ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a word 3-gram that occurs more than once
    """
    metrics = {
        "n_words": word_count(text),
        "word_chars": length(array_join(split_words(text), "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(_non_blank_lines(text), _count_duplicate_lines),
        "n_repeat_words": let(split_words(text), _count_words_in_repeated_ngrams),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def base_rules(measures: Metrics) -> dict[str, Column]:
    """Return rules rejecting texts with under 50 words, or over half in repeated n-grams."""
    return {
        "too_short": measures["n_words"] < 50,
        "repeated_phrases": 2 * measures["n_repeat_words"] > measures["n_words"],
    }


def standard_rules(text: Column, measures: Metrics) -> dict[str, Column]:
    """Extend :func:`base_rules`, with thresholds based on Rae et al., "Gopher" (2021), A.1."""
    mean_word_length = try_divide(measures["word_chars"], measures["n_words"])
    has_many_dup_lines = measures["n_dup_lines"] > 0.3 * size(_non_blank_lines(text))
    non_alpha_word_count = regexp_count(
        concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
    )
    return {
        **base_rules(measures),
        "odd_word_length": ~mean_word_length.between(3, 10),
        "many_symbols": measures["n_symbols"] > 0.1 * measures["n_words"],
        "repeated_lines": has_many_dup_lines
        & (let(_non_blank_lines(text), _duplicate_line_char_fraction) > 0.3),
        "few_letters": non_alpha_word_count > 0.2 * measures["n_words"],
        "shouting": regexp_count(text, lit(r"\p{Lu}\p{Lu}++"))
        > 0.5 * measures["n_words"],
        "bullet_list": _matching_fraction(_non_blank_lines(text), r"\A\s*+[-*•‣◦▪]\s")
        > 0.9,
        "cut_off_lines": _matching_fraction(
            _non_blank_lines(text), r"(?:\.\.\.|…)\s*+\z"
        )
        > 0.3,
    }


def quality_report(
    docs: DataFrame,
    rule_factory: RuleFactory = standard_rules,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, :func:`text_metrics`, ``base_failed``, ``kept`` and ``rejected_by``.

    Rules are profiled on about ``sample_rows`` documents, then evaluated in order of rejections per
    unit cost, short-circuiting at the first failure. The sample only affects rule order, so only
    ``rejected_by`` can vary between runs, and only for documents that fail multiple rules. Null and
    empty texts have all-zero metrics and are rejected as too short. Each row is evaluated
    independently, including duplicates.
    """
    metrics = text_metrics(col("text"))
    metric_cols = {name: col(name) for name in metrics}
    base = base_rules(metric_cols)
    rules = {**base, **rule_factory(col("text"), metric_cols)}
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    rule_order = plan_rule_order(
        profile_rules(_sample(texts, sample_rows).withColumns(metrics), rules)
    )
    evaluated = texts.withColumns(metrics).withColumn(
        "rejected_by", first_failed_rule(rules, rule_order)
    )
    return evaluated.select(
        "doc_id",
        *metrics,
        (base["too_short"] | base["repeated_phrases"]).alias("base_failed"),
        col("rejected_by").isNull().alias("kept"),
        "rejected_by",
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rule_factory: RuleFactory = standard_rules,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that :func:`quality_report` marks as ``kept``, with all input columns.

    Metrics are not part of the output, so each is computed only when a rule that uses it is reached.
    """
    metrics = text_metrics(text_or_empty())
    rules = {**base_rules(metrics), **rule_factory(text_or_empty(), metrics)}
    rule_order = plan_rule_order(
        profile_rules(_sample(docs.select("text"), sample_rows), rules)
    )
    return docs.filter(first_failed_rule(rules, rule_order).isNull())


def _sample(docs: DataFrame, num_rows: int) -> DataFrame:
    return docs.sample(min(1.0, num_rows / max(docs.count(), 1)), seed=0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _matching_fraction(items: Column, pattern: str) -> Column:
    """Return the fraction of items matching ``pattern``, or null for an empty array."""

    def compute_fraction(each: Column) -> Column:
        return try_divide(
            size(F.filter(each, lambda item: item.rlike(pattern))), size(each)
        )

    return let(items, compute_fraction)


def _count_duplicate_lines(lines: Column) -> Column:
    return size(lines) - size(array_distinct(lines))


def _duplicate_line_char_fraction(lines: Column) -> Column:
    """Return the fraction of characters in lines that duplicate an earlier line."""
    distinct_line_chars = length(array_join(array_distinct(lines), ""))
    return 1 - try_divide(distinct_line_chars, length(array_join(lines, "")))


def _count_words_in_repeated_ngrams(each: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash to find candidates, then by text to verify."""

    def ngram_at(start: Column) -> list[Column]:
        return [each[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(_LOW_32_BITS_MASK)
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    entries = transform(
        sequence(lit(0), size(each) - _WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _items_with_duplicate_keys(
        entries, lambda entry: shiftright(entry, 32)
    )
    starts = _items_with_duplicate_keys(
        transform(candidates, resolve_ngram), lambda entry: entry["phrase"]
    )["start"]
    spans = transform(starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1))
    covered_word_count = size(array_distinct(flatten(spans)))
    return when(size(each) > _WINDOW_WORDS, covered_word_count).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose ``key`` is not unique. Their natural sort order must follow the key."""

    def select_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, idx: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, idx - 1)), key(get(sorted_items, idx + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), select_duplicates)
