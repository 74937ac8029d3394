"""Render conversations as chat training examples using only native Spark expressions.

A multi-speaker dialogue produces one training example per speaker, with that speaker in the assistant role.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    floor,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from duebook.operators.joins import lookup_join, salted_join
from duebook.sources.workspace import materialise, materialise_with_count

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
_PART_KEYS = ("conv_id", "part", "overflow")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, ChatML by default. A turn renders as ``start``, a header line, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so that the text cannot inject a turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
    context_turns: int = 8,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. The ``system`` speaker
    keeps its role and is not a participant. Returns ``conv_id``, ``part``, ``overflow``, ``participant``, ``n_turns``,
    ``n_context``, ``text``, ``loss_mask`` and ``n_loss_chars``. The loss mask covers the participant's own texts and
    their end markers, as zero-based, end-exclusive spans of code points.

    A conversation with at most ``turns_per_part`` distinct turns is not split, regardless of turn numbering. Longer
    ones are split by turn number into parts of roughly that size. Each ``part`` is rendered for every participant in
    the conversation, with an empty mask for those who have no turn in it. If duplicate turn numbers push a part past
    twice that size, its turns are hashed into ``overflow`` buckets numbered from 0. Every turn is rendered for every
    participant, and texts are never truncated.

    Each example also includes as context all system turns up to the end of its part and the last ``context_turns``
    numbered turns of the previous part. These account for ``n_context`` of its ``n_turns`` and are excluded from the
    mask, so each turn is trained on once.

    Duplicate rows are rendered once, and ties are ordered by speaker and text. Rows with a null ``turn`` sort last in
    part 0, and rows with a null ``conv_id`` form a single conversation. Null text is treated as empty, and a null or
    blank speaker becomes ``unknown``. Other columns are ignored. Empty or system-only input returns no rows.
    """
    speaker_name = nullif(trim(regexp_replace(speaker_col, r"\s+", " ")), lit(""))
    messages = turns.select(
        "conv_id",
        struct(
            col("turn").isNull().alias("unnumbered"),
            "turn",
            template.defused(coalesce(speaker_name, lit(UNKNOWN_SPEAKER))).alias(
                "speaker"
            ),
            template.defused(coalesce("text", lit(""))).alias("text"),
        ).alias("said"),
    )
    # The row count is an upper bound on distinct turns, so only oversized conversations are deduplicated and recounted.
    row_counts = messages.groupBy("conv_id").count()
    oversized, n_oversized = materialise_with_count(
        row_counts.where(col("count") > turns_per_part).select("conv_id")
    )
    short_df, long_df = (
        lookup_join(messages, oversized, ["conv_id"], how, match_nulls=True)
        for how in ("anti", "semi")
    )
    dialogues = _build_full_dialogues(short_df)
    if n_oversized:
        parts = _assign_parts(materialise(long_df.distinct()), turns_per_part)
        dialogues = dialogues.unionByName(_build_split_dialogues(parts, context_turns))
    rendered = dialogues.select(
        *_PART_KEYS,
        "participant",
        size(F.filter("dialogue", lambda turn: turn.context)).alias("n_context"),
        transform(
            "dialogue", lambda turn: _render_turn(turn.said, turn.context, template)
        ).alias("pieces"),
    )
    turn_texts = transform(
        "pieces", lambda turn: concat(turn.head, turn.body, lit("\n"))
    )
    examples = rendered.select(
        *_PART_KEYS,
        "participant",
        size("pieces").alias("n_turns"),
        "n_context",
        array_join(turn_texts, "").alias("text"),
        _loss_mask(col("pieces")).alias("loss_mask"),
    )
    n_loss_chars = aggregate(
        "loss_mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return examples.withColumn("n_loss_chars", n_loss_chars)


def _build_full_dialogues(messages: DataFrame) -> DataFrame:
    """Build a single-part dialogue for each conversation, with one row per ``participant``."""
    single_part = dict.fromkeys(("part", "overflow"), lit(0).cast("long"))
    dialogues = _aggregate_dialogue(
        _part_turns(messages.withColumns(single_part)), "conv_id"
    ).withColumns(single_part)
    participants = array_remove(array_distinct("dialogue.said.speaker"), SYSTEM)
    return dialogues.withColumn("participant", explode(participants))


def _build_split_dialogues(parts: DataFrame, context_turns: int) -> DataFrame:
    """Build a dialogue for each part and its context, with one row per ``participant`` in the conversation."""
    dialogues = materialise(
        _aggregate_dialogue(
            _part_turns(parts).unionByName(_context_turns(parts, context_turns)),
            *_PART_KEYS,
        )
    )
    speakers = parts.select("conv_id", col("said.speaker").alias("participant"))
    return _null_safe_skew_join(
        dialogues,
        materialise(speakers.where(col("participant") != SYSTEM).distinct()),
        "conv_id",
    )


def _part_turns(parts: DataFrame) -> DataFrame:
    return parts.select(
        *_PART_KEYS, col("part").alias("origin"), "said", lit(False).alias("context")
    )


def _context_turns(parts: DataFrame, context_turns: int) -> DataFrame:
    """Return the context turns each example copies from other examples, with their source part as ``origin``."""
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    targets = materialise(
        parts.select(*_PART_KEYS)
        .distinct()
        .withColumn("origin", F.max("part").over(preceding))
    )
    sources = parts.withColumnsRenamed(
        {"part": "origin", "overflow": "origin_overflow"}
    )

    rank_from_end = row_number().over(
        Window.partitionBy("conv_id", "origin").orderBy(desc("said"))
    )
    ranked = sources.where(~col("said.unnumbered")).withColumn(
        "from_end", rank_from_end
    )
    recent = _null_safe_skew_join(
        targets, ranked.where(col("from_end") <= context_turns), "conv_id", "origin"
    )

    system_turns = _null_safe_skew_join(
        targets.drop("origin"), sources.where(col("said.speaker") == SYSTEM), "conv_id"
    )
    system_context = system_turns.where(
        "origin < part OR origin = part AND origin_overflow != overflow"
    )
    columns = (*_PART_KEYS, "origin", "said")
    return (
        recent.select(*columns)
        .union(system_context.select(*columns))
        .withColumn("context", lit(True))
    )


def _null_safe_skew_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Run a null-safe salted join on keys that may be skewed on both sides."""
    join_key = to_json(struct(*keys))
    return salted_join(
        left.withColumn("key", join_key),
        right.withColumn("key", join_key).drop(*keys),
        "key",
    ).drop("key")


def _aggregate_dialogue(turns: DataFrame, *keys: str) -> DataFrame:
    dialogue = sort_array(collect_set(struct("origin", "said", "context")))
    return turns.repartition(*keys).groupBy(*keys).agg(dialogue.alias("dialogue"))


def _assign_parts(messages: DataFrame, part_size: int) -> DataFrame:
    """Add ``part`` and ``overflow``. Statistics are materialised only for oversized groups, without reading text."""
    turn = col("said.turn").cast("double")
    count = col("count")

    def with_oversized_stats(
        df: DataFrame, keys: list[str], max_rows: int, *aggs: Column
    ) -> DataFrame:
        oversized = materialise(
            df.groupBy(keys)
            .agg(F.count("*").alias("count"), *aggs)
            .where(count > max_rows)
        )
        return lookup_join(df, oversized, keys, match_nulls=True)

    with_bounds = with_oversized_stats(
        messages,
        ["conv_id"],
        part_size,
        F.min(turn).alias("first"),
        F.max(turn).alias("last"),
    )
    position = (turn - col("first")) * (count / (col("last") - col("first") + 1))
    parts = with_bounds.select(
        "conv_id", zeroifnull(floor(position / part_size)).alias("part"), "said"
    )
    overflow = zeroifnull(pmod(xxhash64("said"), ceil(count / part_size))).alias(
        "overflow"
    )
    return with_oversized_stats(parts, ["conv_id", "part"], 2 * part_size).select(
        "conv_id", "part", overflow, "said"
    )


def _render_turn(message: Column, is_context: Column, template: ChatTemplate) -> Column:
    is_assistant = message.speaker == col("participant")
    role = (
        when(is_assistant, "assistant")
        .when(message.speaker == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), message.speaker))
    )
    return struct(
        concat(lit(template.start), role, lit("\n")).alias("head"),
        concat(message.text, lit(template.end)).alias("body"),
        (is_assistant & ~is_context).alias("trained"),
    )


def _loss_mask(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.offset + length(turn.head)
        end = start + length(turn.body)
        spans = when(
            turn.trained,
            array_append(acc.spans, struct(start.alias("start"), end.alias("end"))),
        )
        return struct(
            (end + 1).alias("offset"), spans.otherwise(acc.spans).alias("spans")
        )

    initial = struct(lit(0), array()).cast(
        "struct<offset: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(rendered_turns, initial, accumulate_spans, lambda acc: acc.spans)
