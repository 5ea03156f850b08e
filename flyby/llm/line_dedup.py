"""Boilerplate removal based on per-site line frequency, using only built-in functions.

Menus, footers and consent notices appear on a large fraction of a site's pages. Measuring frequency per site, rather
than across the corpus, also detects boilerplate on small sites and preserves sentences that many sites each quote once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    split,
    transform,
    xxhash64,
)

from flyby.llm.columns import restore_columns, stash_columns, sorted_contains
from flyby.llm.groups import lookup_join
from flyby.sources.scratch import materialize, temporarily_materialize

MAX_RATIO = 0.02
MIN_PAGES = 5

_TRIM_CHARS = " \t\r"
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL for use as the site key, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their site's pages and on at least ``min_pages`` pages.

    Returns all rows and columns with the text cleaned, adding or replacing ``lines_removed``. Lines are split on line
    feeds and compared by a 64-bit hash after trimming spaces, tabs and carriage returns. Each line is counted once per
    page. Blank lines are always preserved.

    Every row counts as a page, including duplicates. Rows with a null site are grouped as one site. Null texts stay
    null, texts containing only boilerplate become empty, and empty input produces an empty result. IDs are only used
    for salting.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    site = col(site) if isinstance(site, str) else site
    pages = stash_columns(docs, site=site, id=col(id_col), text=col(text_col))
    joined = lookup_join(
        pages, _find_boilerplate_keys(pages, max_ratio, min_pages), ["site"], "id"
    )
    cleaned = joined.withColumn("lines", _split_lines()).withColumn(
        "kept",
        F.filter(
            "lines", lambda line: ~sorted_contains(col("boilerplate"), _hash_line(line))
        ),
    )
    num_removed = coalesce(array_size("lines") - array_size("kept"), lit(0)).cast(
        "bigint"
    )
    return restore_columns(
        cleaned, {text_col: array_join("kept", "\n"), "lines_removed": num_removed}
    )


def _find_boilerplate_keys(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return a materialized table with a sorted array of boilerplate line hashes per site.

    Array size is bounded by the site's mean lines per page divided by ``max_ratio``, regardless of its page count.
    """
    line_hashes = array_remove(
        array_distinct(transform(_split_lines(), _hash_line)), _hash_line(lit(""))
    )
    line_counts = (
        pages.select("site", explode(line_hashes).alias("line"))
        .groupBy("site", "line")
        .count()
    )
    page_counts = pages.groupBy("site").agg(count("*").alias("pages"))
    with (
        temporarily_materialize(
            line_counts.filter(col("count") >= min_pages), "lines"
        ) as repeated_lines,
        temporarily_materialize(
            page_counts.filter(col("pages") >= min_pages), "sites"
        ) as sites,
    ):
        line_stats = lookup_join(repeated_lines, sites, ["site"], "line", "inner")
        frequent_lines = line_stats.filter(col("count") / col("pages") > max_ratio)
        boilerplate_by_site = frequent_lines.groupBy("site").agg(
            sort_array(collect_list("line")).alias("boilerplate")
        )
        return materialize(boilerplate_by_site, "boilerplate")


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))
