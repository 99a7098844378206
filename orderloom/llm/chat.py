"""Convert chat logs into training text.

Logs often record a conversation once per request, each copy a turn or two longer than the last. Training on every copy
would overweight the early turns, so only maximal conversations (those that are not a prefix of another) are rendered.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import broadcast_if_small, text_or_empty
from orderloom.llm.prefix_sums import SortedRanges
from orderloom.sources.scratch import Scratch, get_run_scoped_scratch, temporary_scratch

_MESSAGE_SORT_COLUMNS = ["unnumbered", "turn", "digest"]
_MESSAGE_KEY = ["conv_id", *_MESSAGE_SORT_COLUMNS]
_HASH_COLUMNS = ["hash_high", "hash_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, role, `separator`, text, `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Render the maximal conversations in `turns_df` `(conv_id, turn, role, text)`.

    A conversation is dropped if its ordered roles and texts are a prefix of a longer one. Among duplicates, the
    smallest `conv_id` is kept and `copies` counts them. The result has `conv_id`, `segment`, `n_turns`, `copies`, the
    rendered `text` and `loss_spans`: the start and end character offsets of the trained roles' message bodies,
    including the closing marker. A conversation with more than `segment_turns` messages is split across several rows,
    whose texts concatenate in `segment` order.

    Turn numbers are only used for ordering, so gaps are allowed. Null turns sort last, and ties are broken by content
    hash. Duplicate rows count once. A null role is rendered as `unknown` and null text as an empty string; text is
    never modified or truncated. Rows with a null `conv_id` are dropped, other columns are ignored, and empty input
    produces an empty result.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns has to be positive")
    messages_df = _prepare_messages(turns_df)
    run_scratch = get_run_scoped_scratch(turns_df.sparkSession)
    with temporary_scratch(turns_df.sparkSession) as scratch:
        hashed_df = scratch.store(_with_prefix_hashes(messages_df, scratch))
        segment = F.explode(
            F.sequence(F.lit(0), F.expr(f"int((n_turns - 1) div {segment_turns})"))
        )
        maximal_df = run_scratch.store(
            _maximal_conversations(hashed_df).withColumn("segment", segment)
        )
        segmented_df = hashed_df.select(
            *_MESSAGE_KEY, F.expr(f"int(position div {segment_turns})").alias("segment")
        )
        overflow_df, metrics = run_scratch.store_with(
            segmented_df.filter("segment > 0"), rows=F.count("*")
        )
    # Aggregate before joining to `maximal_df`, so duplicates are combined before the single shuffle both steps share.
    grouped_df = (
        messages_df.join(
            broadcast_if_small(overflow_df, metrics["rows"]), _MESSAGE_KEY, "left"
        )
        .groupBy("conv_id", F.coalesce("segment", F.lit(0)).alias("segment"))
        .agg(
            F.collect_set(F.struct(*_MESSAGE_SORT_COLUMNS, "role", "text")).alias(
                "messages"
            )
        )
    )
    chats_df = grouped_df.join(maximal_df, ["conv_id", "segment"]).withColumn(
        "messages", F.sort_array("messages")
    )
    rendered = F.transform(
        "messages",
        lambda message: F.concat(
            _render_header(message, template), _render_body(message, template)
        ),
    )
    return chats_df.select(
        "conv_id",
        "segment",
        "n_turns",
        "copies",
        F.array_join(rendered, "").alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def _prepare_messages(turns_df: DataFrame) -> DataFrame:
    normalized_df = turns_df.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    return normalized_df.withColumn(
        "digest", F.expr("left(sha2(concat(length(role), ':', role, text), 256), 32)")
    )


def _message_hashes() -> dict[str, Column]:
    """Return a message's position-dependent contribution to each half of the 128-bit rolling hash."""
    return {
        name: F.xxhash64(F.lit(name), "position", "digest") for name in _HASH_COLUMNS
    }


def _with_prefix_hashes(messages_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each distinct message with its `position` and the hash of all preceding messages.

    The rolling hash uses XOR, which is associative, so a conversation of any length can be hashed across many tasks.
    """
    ranges = SortedRanges.of(
        messages_df.select(*_MESSAGE_KEY).distinct(),
        ["conv_id"],
        _MESSAGE_SORT_COLUMNS,
        scratch,
    )
    return (
        ranges.with_sums_before(position=F.lit(1))
        .with_xors_before(**_message_hashes())
        .rows
    )


def _maximal_conversations(hashed_df: DataFrame) -> DataFrame:
    """Deduplicate conversations by their full hash and drop those that are a prefix of a longer one."""
    conversations_df = hashed_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        *(
            F.bit_xor(message_hash).alias(name)
            for name, message_hash in _message_hashes().items()
        ),
    )
    keys = ["n_turns", *_HASH_COLUMNS]
    deduplicated_df = conversations_df.groupBy(*keys).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    prefixes_df = (
        hashed_df.filter("position > 0")
        .select(F.col("position").alias("n_turns"), *_HASH_COLUMNS)
        .distinct()
    )
    return deduplicated_df.join(prefixes_df, keys, "anti").drop(*_HASH_COLUMNS)


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), message.role, F.lit(template.separator))


def _render_body(message: Column, template: ChatTemplate) -> Column:
    return F.concat(message.text, F.lit(template.closing))


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.written + F.length(_render_header(message, template))
        end = start + F.length(_render_body(message, template))
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            message.role.isin(list(template.trained_roles)), extended_spans
        ).otherwise(acc.spans)
        return F.struct(end.alias("written"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("written"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate("messages", initial, accumulate_spans, lambda acc: acc.spans)
