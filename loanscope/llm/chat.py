"""Chat formatting by prefix-target expansion: one training example for each assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    lead,
    left,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from loanscope.operators.joins import broadcast_if_small

# A turn is serialized as <turn>role<text>content</turn> followed by a newline.
TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

TURNS_PER_TASK = 512

_CONTROL_SUFFIX_PATTERN = r"\\*+(?:/?turn|text)>"


def escape(text: Column) -> Column:
    """Insert a backslash after the ``<`` of each control string, including any that already look escaped."""
    return regexp_replace(text, rf"<(?={_CONTROL_SUFFIX_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``, restoring the original text exactly."""
    return regexp_replace(text, rf"<\\(?={_CONTROL_SUFFIX_PATTERN})", "<")


def expand_prefix_targets(
    turns_df: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Build one example per ``target_role`` turn, with all earlier turns as context and loss on that reply only.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns ``conv_id``,
    ``n_turns`` (in the example), the formatted ``text``, and the loss mask as ``loss_start`` (0-based, in code points)
    and ``loss_length``. With ``keep_unanswered``, a conversation that does not end in a reply produces an extra example
    with all its turns and an empty mask, so the output is lossless.

    Output size is quadratic in conversation length, so long conversations are split across tasks in sections of
    ``turns_per_task`` turns. This does not affect the result.

    A null role or text is treated as an empty string, and rows with a null ``conv_id`` form one conversation. Rows are
    ordered by turn (nulls last), role and text, and are not deduplicated. Empty input gives empty output. Nothing is
    truncated: the last example contains the whole conversation, which must therefore fit in one Spark row.
    """
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    replicated_df, partition_keys = _replicate_by_section(
        turns_df.select("conv_id", "turn", role, text), turns_per_task
    )
    formatted = concat(
        lit(TURN_START), escape(col("role")), lit(TEXT_START), "body", lit(TURN_END)
    )
    replicated_df = replicated_df.withColumn("body", escape(col("text"))).withColumn(
        "formatted", formatted
    )

    turn_window = Window.partitionBy(*partition_keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered_df = replicated_df.select(
        "conv_id",
        "section",
        "role",
        "formatted",
        row_number().over(turn_window).cast("long").alias("n_turns"),
        F.sum(F.length("formatted"))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("end"),
        F.length("body").cast("long").alias("body_length"),
        lead("role").over(turn_window).isNull().alias("is_last"),
    )

    turn_section = floor((col("n_turns") - 1) / turns_per_task)
    is_reply = col("role") == target_role
    is_target = (is_reply | (col("is_last") & keep_unanswered)) & (
        turn_section == col("section")
    )
    boundary = struct(
        "n_turns",
        "end",
        when(is_reply, col("body_length")).otherwise(0).alias("loss_length"),
    )
    prefix_df = numbered_df.filter(turn_section <= col("section"))
    sections_df = prefix_df.groupBy(*partition_keys).agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "formatted")))["formatted"], ""
        ).alias("whole"),
        collect_list(when(is_target, boundary)).alias("cuts"),
    )
    return sections_df.select("conv_id", "whole", inline("cuts")).select(
        "conv_id",
        "n_turns",
        left("whole", col("end").cast("int")).alias("text"),
        (col("end") - len(TURN_END) - col("loss_length")).alias("loss_start"),
        "loss_length",
    )


def _replicate_by_section(
    turns_df: DataFrame, length: int
) -> tuple[DataFrame, list[str]]:
    """Replicate each conversation once per ``section`` of ``length`` turns; return the rows and their partition keys.

    If all conversations fit in one section, the only key is ``conv_id``, so grouping by it later avoids a shuffle.
    """
    sizes_df = turns_df.groupBy(col("conv_id").alias("long_id")).agg(
        ceil(count("*") / length).alias("n_sections")
    )
    long_convs_df = broadcast_if_small(sizes_df.filter("n_sections > 1"))
    if not long_convs_df.count():
        return turns_df.withColumn("section", lit(0)), ["conv_id"]
    joined_df = turns_df.join(
        long_convs_df, col("conv_id").eqNullSafe(col("long_id")), "left"
    )
    section = explode(sequence(lit(0), coalesce("n_sections", lit(1)) - 1))
    return joined_df.select(*turns_df.columns, section.alias("section")), [
        "conv_id",
        "section",
    ]


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of structs with unescaped ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return transform(
        F.filter(split(text, TURN_END), lambda turn: turn != ""), parse_turn
    )


def digest_conversations(examples_df: DataFrame) -> DataFrame:
    """Aggregate examples into one row of counts and checksums per conversation, to verify that formatting is lossless.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline for each turn) come from the longest example.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under all loss masks in order, and ``formatted_chars``
    is the total length of all examples.
    """
    target_text = substr(
        "text", (col("loss_start") + 1).cast("int"), col("loss_length").cast("int")
    )
    replies = sort_array(
        collect_list(struct("n_turns", unescape(target_text).alias("reply")))
    )["reply"]
    conversations_df = examples_df.groupBy("conv_id").agg(
        parse_turns(max_by("text", "n_turns")).alias("turns"),
        array_join(replies, "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
