"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from visitmill.llm.expressions import (
    sorted_array_contains,
    let,
    pack_row,
    unpack_row,
    sanitize_text,
)
from visitmill.operators.joins import skew_aware_left_join
from visitmill.runtime import checkpoint

# Sites rotate ads and footers. Each of 60 variants averages 1.7% of pages, but can drop to a third of that by chance.
MAX_SHARE = 0.005
MIN_PAGES = 3

# HTML elements that begin or end a line of text.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|caption|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|"
    "li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
# Common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}
# Matches comments, scripts and styles (including their content), and inline tags.
_INVISIBLE_HTML_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z)"
    rf"|(?!/?(?:{_BLOCK_ELEMENTS})\b)[a-z/!?][^<>]*+>)"
)
# Matches a newline or any remaining tag. A leading character class is much faster than a top-level alternation.
_LINE_BREAK_PATTERN = r"[\n<](?:(?<=\n)|/?[A-Za-z][^<>]*+>)"
_LINE_WHITESPACE = " \t\v\f\r"
_HOST_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
)


def _trim_line(line: Column) -> Column:
    # Spark scans the whole string to right-trim custom characters, so only do it when there is trailing whitespace.
    needs_rtrim = reduce(or_, map(line.endswith, _LINE_WHITESPACE))
    return when(needs_rtrim, btrim(line, lit(_LINE_WHITESPACE))).otherwise(
        ltrim(line, lit(_LINE_WHITESPACE))
    )


def extract_visible_text(html: Column) -> Column:
    """Extract visible text as trimmed, non-empty lines. An unclosed script extends to the end of the page."""
    lines = array_remove(
        split(regexp_replace(html, _INVISIBLE_HTML_PATTERN, ""), _LINE_BREAK_PATTERN),
        "",
    )

    def decode_entities(line: Column) -> Column:
        decoded = reduce(
            lambda text, entity: replace(text, *map(lit, entity)),
            _HTML_ENTITIES.items(),
            line,
        )
        return when(line.contains("&"), decoded).otherwise(line)

    return concat_ws(
        "\n", array_remove(transform(transform(lines, decode_entities), _trim_line), "")
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without user info or port. Return null if there is no host."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def _hash_lines(lines: Column) -> Column:
    """Hash each trimmed line, mapping blank lines to null."""
    return transform(
        transform(lines, _trim_line), lambda line: when(line != "", xxhash64(line))
    )


def find_boilerplate_lines(
    pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Find lines that appear on more than ``max_share`` of a host's pages and on at least ``min_pages`` of them.

    Returns ``host``, ``line_key``, ``n_pages`` and ``host_pages``. Only hashes are shuffled, after map-side
    aggregation, so neither large hosts nor frequent lines cause skew.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    with_host = pages.select(
        extract_host(sanitize_text("url")).alias("host"), sanitize_text().alias("text")
    ).dropna(subset="host")
    line_hashes = array_distinct(array_compact(_hash_lines(split("text", "\n"))))
    line_counts = (
        with_host.select("host", explode(line_hashes).alias("line_key"))
        .groupBy("host", "line_key")
        .count()
    )
    frequent_lines = checkpoint(
        line_counts.filter(col("count") >= min_pages).withColumnRenamed(
            "count", "n_pages"
        )
    )
    page_counts = with_host.groupBy("host").agg(count("*").alias("host_pages"))
    return skew_aware_left_join(
        frequent_lines, page_counts, ["host"], ["line_key"]
    ).filter(expr("n_pages / host_pages") > max_share)


def remove_boilerplate(
    pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Drop lines found by ``find_boilerplate_lines`` from ``text``, and add ``host``, ``n_lines`` and ``n_dropped``.

    Duplicate rows count as separate pages, and each line counts once per page. Lines are trimmed for comparison;
    blank lines are kept but not counted. No lines are removed from pages whose ``url`` has no host. Null text becomes
    an empty string, and no rows are dropped. The added columns overwrite input columns of the same name.
    """
    # The array is bounded regardless of host size: it has fewer entries than (mean lines per page) / max_share.
    sorted_hashes = sort_array(array_agg("line_key")).alias("host_keys")
    boilerplate_by_host = (
        find_boilerplate_lines(pages, max_share, min_pages)
        .groupBy("host")
        .agg(sorted_hashes)
    )
    with_host = pages.select(
        pack_row(pages),
        extract_host(sanitize_text("url")).alias("host"),
        xxhash64("url").alias("salt"),
    )

    def filter_lines(lines: Column, line_hashes: Column) -> Column:
        return let(
            F.filter(
                lines,
                lambda _, i: ~sorted_array_contains(line_hashes[i], col("host_keys")),
            ),
            lambda content_lines: struct(
                concat_ws("\n", content_lines).alias("text"),
                size(array_compact(line_hashes)).cast("bigint").alias("n_lines"),
                (size(lines) - size(content_lines)).cast("bigint").alias("n_dropped"),
            ),
        )

    def hash_and_filter_lines(lines: Column) -> Column:
        return let(
            _hash_lines(lines), lambda line_hashes: filter_lines(lines, line_hashes)
        )

    cleaned = skew_aware_left_join(
        with_host, boilerplate_by_host, ["host"], ["salt"]
    ).select(
        "row",
        "host",
        inline(
            array(let(split(sanitize_text("row.text"), "\n"), hash_and_filter_lines))
        ),
    )
    return unpack_row(cleaned, *cleaned.columns[1:])
