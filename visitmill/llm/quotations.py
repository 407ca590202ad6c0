"""Convert threads whose messages quote each other into chats in reply order, with the quotes removed.

A line's quote level is its number of leading ``>`` markers. The lines of each level are concatenated and split into
sentences, which are hashed ignoring case, whitespace and punctuation so that rewrapped and trimmed quotes still match.
A sentence is attributed to the first message in the conversation that contains it unquoted.

Linking and ordering use only hashes and numbers. A conversation of more than a few hundred messages is never processed
in a single task: its frequently quoted sentences (hot keys) are spread across tasks, and it is ordered using joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    format_string,
    inline,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from visitmill.llm.expressions import let, sanitize_text
from visitmill.llm.reply_order import NO_PARENT, order_by_paths, order_by_euler_tour
from visitmill.operators.joins import skew_aware_left_join
from visitmill.operators.ordering import with_position
from visitmill.runtime import checkpoint

MESSAGES_PER_PART = 256
SHORT_THREAD = 512
TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_QUOTE_MARKS = "> \t"
# Matches an attribution line such as "On Monday, Kim wrote:" that is followed by a quote.
_ATTRIBUTION_PATTERN = (
    r"(?dmi)^[^\n]{0,200}\b(?:wrote|writes|said):[ \t]*+\n(?=(?:[ \t]*+\n)?[ \t]*+>)"
)
_ATTRIBUTION_PREFILTER = r":[ \t]*+\n"
_QUOTED_LINE_PATTERN = r"(?dm)^[ \t]*+>[^\n]*+\n?"
_PASSAGE_END_PATTERN = r"[.!?]\s|\n"


def _normalise_message(text: Column) -> Column:
    return let(
        replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n")),
        lambda text: when(
            text.rlike(_ATTRIBUTION_PREFILTER),
            regexp_replace(text, _ATTRIBUTION_PATTERN, ""),
        ).otherwise(text),
    )


def _keep_alphanumeric(sentence: Column) -> Column:
    # Nearly all removed characters are spaces, which a literal replace strips far faster than the regex.
    return regexp_replace(replace(sentence, lit(" ")), r"[^\p{L}\p{N}]+", "")


def strip_quoted_lines(text: Column) -> Column:
    """Remove quoted lines, their attribution lines, and leading and trailing whitespace from a message."""
    return btrim(
        regexp_replace(_normalise_message(text), _QUOTED_LINE_PATTERN, ""), lit(" \t\n")
    )


def passages(text: Column) -> Column:
    """Return an array of the ``level``, ``hash`` and ``length`` of each distinct sentence. Level 0 is unquoted text."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, f"[{_QUOTE_MARKS}]*", 0), lit(">"))
        return struct(
            level.alias("level"), ltrim(line, lit(_QUOTE_MARKS)).alias("body")
        )

    def extract_level_passages(lines: Column, level: Column) -> Column:
        bodies = transform(
            lines,
            lambda line: when(
                (line.level == level) & (line.body != ""), line.body
            ).otherwise("\n"),
        )
        sentences = split(lower(concat_ws(" ", bodies)), _PASSAGE_END_PATTERN)
        normalised = transform(sentences, _keep_alphanumeric)
        return transform(
            array_distinct(array_remove(normalised, "")),
            lambda s: struct(
                level.alias("level"),
                xxhash64(s).alias("hash"),
                length(s).alias("length"),
            ),
        )

    def extract_all_passages(lines: Column) -> Column:
        levels = array_distinct(transform(lines, lambda line: line.level))
        return flatten(
            transform(levels, lambda level: extract_level_passages(lines, level))
        )

    return let(
        transform(split(_normalise_message(text), "\n"), parse_line),
        extract_all_passages,
    )


def thread_messages(messages: DataFrame, short_thread: int = SHORT_THREAD) -> DataFrame:
    """Link and order ``messages`` (conv_id, turn, role, text), and remove the quotes from their ``text``.

    Adds ``message_no`` (index in turn order), ``reply_to`` (the parent's ``message_no``), ``by_quote`` (whether the
    parent was resolved from a quote), ``depth`` and ``position`` (index in depth-first order).

    A message's parent is the earlier message that it quotes at the outermost level. Ties go to the message with the
    most quoted text, then to the latest. If no quote matches, the parent is the previous message.

    Rows are deduplicated. Messages with a null turn sort last, and those that share a turn are ordered by content hash.
    All messages with a null ``conv_id`` form one conversation. Null text is treated as empty, and quote-only messages
    are kept with empty text. Other columns are ignored, and empty input returns no rows.

    Conversations of up to ``short_thread`` messages are ordered in a single task. This affects only the query plan.
    """
    prepared = messages.select(
        "conv_id",
        col("turn").cast("bigint"),
        col("role").cast("string"),
        sanitize_text().alias("text"),
    ).withColumns(
        {
            "tree": coalesce(concat(lit("="), col("conv_id").cast("string")), lit("")),
            "content": xxhash64(to_json(struct("turn", "role")), "text"),
        }
    )
    parsed = prepared.select(
        "tree", "content", "turn", passages(col("text")).alias("passages")
    ).distinct()
    # A global range-partitioned sort, which also splits up messages that share a conversation and a turn.
    numbered = with_position(parsed, ["tree", asc_nulls_last("turn"), "content"]).rows
    ordered = _order_by_replies(
        numbered.selectExpr("tree", "content", "passages", "position AS node"),
        short_thread,
    )

    unquoted = prepared.withColumn(
        "text", strip_quoted_lines(col("text"))
    ).dropDuplicates(["tree", "content"])
    return unquoted.join(ordered, ["tree", "content"]).select(
        "conv_id",
        "turn",
        "role",
        "text",
        col("node").alias("message_no"),
        nullif("parent", lit(NO_PARENT)).alias("reply_to"),
        col("quoted").isNotNull().alias("by_quote"),
        "depth",
        "position",
    )


def _order_by_replies(messages: DataFrame, short_thread: int) -> DataFrame:
    """Link and order messages, converting ``node`` from a global index to a per-conversation index."""
    thread_stats = messages.groupBy("tree").agg(
        F.min("node").alias("first"), count("*").alias("tree_size")
    )
    long_threads = checkpoint(thread_stats.filter(col("tree_size") > short_thread))
    tagged = skew_aware_left_join(messages, long_threads, ["tree"], ["node"])

    def build_trees(linked: DataFrame, first_node: Column) -> DataFrame:
        reindexed = linked.withColumns(
            {"node": col("node") - first_node, "quoted": col("quoted") - first_node}
        )
        return reindexed.withColumn("parent", coalesce("quoted", col("node") - 1))

    short_thread_messages = _resolve_quoted_messages(
        tagged.filter("tree_size IS NULL"), may_be_hot=False
    )
    ordered = order_by_paths(
        build_trees(
            short_thread_messages, F.min("node").over(Window.partitionBy("tree"))
        )
    )
    if long_threads.isEmpty():
        return ordered
    long_thread_messages = _resolve_quoted_messages(
        tagged.filter("tree_size IS NOT NULL"), may_be_hot=True
    )
    return ordered.unionByName(
        order_by_euler_tour(build_trees(long_thread_messages, col("first")))
    )


def _resolve_quoted_messages(messages: DataFrame, may_be_hot: bool) -> DataFrame:
    """Replace ``passages`` with ``quoted``, the parent message resolved from quotes, or null if none matches."""
    sentences = messages.select("tree", "node", inline("passages"))
    join_keys = ["tree", "hash"]
    quotes = sentences.filter("level > 0")
    originals = (
        sentences.filter("level = 0")
        .groupBy(*join_keys)
        .agg(F.min("node").alias("quoted"))
    )
    matches = (
        skew_aware_left_join(quotes, originals, join_keys, ["node"])
        if may_be_hot
        else quotes.join(originals, join_keys)
    )
    parents = (
        matches.filter("quoted < node")
        .groupBy("tree", "node", "level", "quoted")
        .agg(F.sum("length").alias("length"))
        .groupBy("tree", "node")
        .agg(expr("max_by(quoted, struct(-level, length, quoted)) AS quoted"))
    )
    return messages.drop("passages").join(parents, ["tree", "node"], "left")


def format_chats(
    threaded: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Format ``thread_messages`` output as chats: ``conv_id``, ``part``, ``n_messages``, ``messages`` and ``text``.

    Conversations are split into parts of at most ``messages_per_part`` messages, which bounds row size without
    dropping any. A null role is rendered as ``unknown`` in ``text``.
    """
    if messages_per_part < 1:
        raise ValueError("messages_per_part must be at least 1")
    message = struct(
        "position", "message_no", "reply_to", "by_quote", "turn", "role", "text"
    )
    parts = threaded.groupBy(
        "conv_id", expr(f"position div {messages_per_part}").alias("part")
    ).agg(
        count("*").alias("n_messages"),
        sort_array(collect_list(message)).alias("messages"),
    )
    turns = transform(
        "messages",
        lambda msg: format_string(
            TURN_TEMPLATE, coalesce(msg.role, lit("unknown")), msg.text
        ),
    )
    return parts.withColumn("text", concat_ws("", turns))
