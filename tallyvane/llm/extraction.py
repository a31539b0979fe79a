"""Extract the main text of web pages using per-host consensus on the content path.

When a page is scored in isolation, a long promotion can outscore a short article. Pages on a site
share templates, so each page votes for the path of its highest-scoring container, and a second
pass extracts the text from the host's consensus paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyvane.functions.strings import lower_case
from tallyvane.llm.batches import compute_columns, sanitize_utf8
from tallyvane.llm.documents import let, save
from tallyvane.llm.page_outline import outline
from tallyvane.operators.skew import lookup_join

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)

_OUTLINE_SCHEMA = """
    blocks array<string>,
    containers array<struct<path: long, first: int, blocks: int, score: double>>,
    path long,
    selector string"""


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, ``selector`` and ``by_consensus``.

    The text contains the article's blocks, including the title, one per line, with character
    references decoded and whitespace collapsed. A consensus path needs at least ``min_votes`` votes
    and at least ``min_share`` times the votes of the host's top path. Each page uses the most-voted
    consensus path it contains. A page with none, or with no host in its URL, falls back to its own
    highest-scoring container.

    Null or empty HTML, or a page without an article, yields empty text. Unclosed and unmatched tags
    are tolerated. Duplicate rows each cast a vote and are all returned.
    """
    outlines = save(_parse_outlines(pages), "page-outlines")
    consensus_paths = save(
        _find_consensus_paths(outlines, min_votes, min_share), "host-paths"
    )
    outlines = outlines.withColumn(
        "paths", sort_array(array_distinct("containers.path"))
    )
    outlines = outlines.withColumn("layout", xxhash64("paths"))
    layouts = save(
        _group_consensus_paths_by_layout(outlines, consensus_paths), "layout-paths"
    )

    def build_sort_key(container: Column) -> Column:
        position = coalesce(array_position("winners.path", container["path"]), lit(0))
        return struct(
            position.cast("int").alias("place"),
            container["score"].alias("score"),
            container["blocks"].alias("blocks"),
            (-container["first"]).alias("earliness"),
        )

    def extract_content(sort_key: Column) -> Column:
        text = array_join(
            F.slice("blocks", 1 - sort_key["earliness"], sort_key["blocks"]), "\n"
        )
        selector = coalesce(get("winners.selector", sort_key["place"] - 1), "selector")
        by_consensus = (sort_key["place"] > 0).alias("by_consensus")
        return array(
            struct(text.alias("text"), selector.alias("selector"), by_consensus)
        )

    best_key = array_max(transform("containers", build_sort_key))
    return (
        lookup_join(outlines, layouts, ["host", "layout"], "left")
        .select("page_id", "url", inline(let(best_key, extract_content)))
        .withColumn("n_chars", length("text").cast("long"))
        .select("page_id", "url", "text", "n_chars", "selector", "by_consensus")
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page once into blocks and containers, which the second pass reuses."""
    host = lower_case(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)).alias(
        "host"
    )
    return compute_columns(
        pages,
        ["page_id", "url", host],
        [sanitize_utf8(col("html"))],
        lambda html_batch: zip(*map(outline, html_batch.to_pylist())),
        _OUTLINE_SCHEMA,
    )


def _find_consensus_paths(
    outlines: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return one row for each ``host`` and ``path`` that meets both vote thresholds."""
    return (
        outlines.filter((col("host") != "") & col("path").isNotNull())
        .groupBy("host", "path", "selector")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= min_votes)
        .withColumn(
            "share", col("votes") / F.max("votes").over(Window.partitionBy("host"))
        )
        .filter(col("share") >= min_share)
        .drop("share")
    )


def _group_consensus_paths_by_layout(
    outlines: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Collect the consensus paths of each host and layout into ``winners``, by ascending votes.

    A layout is the set of container paths on a page, so each list is bounded by one page's
    container count, regardless of how many templates the host has.
    """
    layout_paths = outlines.select(
        "host", "layout", explode("paths").alias("path")
    ).distinct()
    return (
        lookup_join(layout_paths, consensus_paths, ["host", "path"])
        .groupBy("host", "layout")
        .agg(
            sort_array(collect_list(struct("votes", "selector", "path"))).alias(
                "winners"
            )
        )
    )
