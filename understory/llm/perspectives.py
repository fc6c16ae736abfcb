"""Chat formatting from each participant's perspective, implemented without Python UDFs.

A multi-speaker conversation produces one training example per speaker: that speaker is the
assistant, the others are named users, and the loss mask covers only the assistant's messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from understory.llm.documents import text_or_empty
from understory.llm.frames import checkpoint_and_cleanup
from understory.operators.sizing import broadcast_if_small
from understory.operators.skew import with_rank

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
TURN_ORDER = ["unnumbered", "turn", "speaker", "content"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role and optional name, a newline, content and ``closing``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    name_label: str = " name="
    separator: str = "\n"

    def __post_init__(self) -> None:
        if min(len(self.opening), len(self.closing)) < 2:
            raise ValueError(
                "the opening and closing markers need two or more characters"
            )

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        """Render the header that precedes a message's content."""
        name = F.concat(
            F.lit(self.name_label), F.translate(message["name"], "\r\n", "  ")
        )
        label = F.concat(message["role"], self.defused(text_or_empty(name)))
        return F.concat(F.lit(self.opening), label, F.lit("\n"))

    def rendered(self, message: Column) -> Column:
        """Render a complete message, including the trailing separator."""
        suffix = F.lit(self.closing + self.separator)
        return F.concat(self.header(message), message["content"], suffix)


def rotate_perspectives(
    turns: DataFrame,
    speaker: Column | str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
) -> DataFrame:
    """Render each conversation (``conv_id``, ``turn``, ``text``) once per participant.

    Each output row has ``conv_id``, ``part``, ``participant``, ``messages`` (role, name, content),
    the rendered ``text``, and the loss mask as ``loss_spans``: zero-based, end-exclusive character
    ranges covering each assistant message's content and closing marker. Conversations longer than
    ``max_turns`` are split into parts, each rendered only for its own speakers. A leading system
    message is repeated at the start of every later part and excluded from the loss.

    The "system" speaker keeps its role in every perspective and is not a participant, so
    system-only conversations produce no rows. A null or blank speaker becomes "unknown", and null
    text is treated as empty. Turns with a null ``turn`` sort last, ties are broken by speaker and
    text, and rows equal in all three are deduplicated. Turns with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError(f"max_turns must be at least 1, got {max_turns}")
    cleaned = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.nullif(F.trim(speaker), F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        template.defused(text_or_empty()).alias("content"),
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*TURN_ORDER))).alias("turns")
    conversations = (
        _split_long_conversations(cleaned, max_turns)
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM_ROLE)
    perspectives = conversations.withColumn("participant", F.explode(participants))
    perspectives = perspectives.withColumn(
        "messages", F.transform("turns", _build_message)
    ).drop("turns")
    return perspectives.withColumns(
        {
            "text": F.array_join(F.transform("messages", template.rendered), ""),
            "loss_spans": _loss_spans(template),
        }
    )


def _split_long_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` column. Only long conversations are ranked, each across multiple tasks."""
    turn_counts = turns.groupBy(F.struct("conv_id").alias("conversation")).count()
    long_keys = checkpoint_and_cleanup(
        turn_counts.where(F.col("count") > max_turns).select("conversation")
    )
    if not (num_long := long_keys.count()):
        return turns.withColumn("part", F.lit(0).cast("long"))

    long_keys = broadcast_if_small(long_keys, num_long)
    turns = turns.withColumn("conversation", F.struct("conv_id"))
    short_turns = turns.join(long_keys, "conversation", "left_anti").withColumn(
        "place", F.lit(1)
    )
    long_turns = turns.join(long_keys, "conversation", "left_semi").distinct()
    ranked = with_rank(long_turns, "conversation", TURN_ORDER, "place")
    system_prompts = ranked.where(f"place = 1 AND speaker = '{SYSTEM_ROLE}'").drop(
        "place"
    )
    part_starts = ranked.where(f"place > 1 AND (place - 1) % {max_turns} = 0")[
        "conversation", "place"
    ]
    all_turns = short_turns.unionByName(ranked).unionByName(
        part_starts.join(system_prompts, "conversation")
    )
    return all_turns.withColumn("part", F.expr(f"(place - 1) DIV {max_turns}"))


def _build_message(turn: Column) -> Column:
    is_assistant = turn["speaker"] == F.col("participant")
    is_system = turn["speaker"] == SYSTEM_ROLE
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, SYSTEM_ROLE)
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, turn["speaker"]).alias("name"),
        turn["content"].alias("content"),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + F.length(template.header(message))
        end = start + F.length(message["content"]) + len(template.closing)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", appended).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.separator)).alias("at"), spans.alias("spans")
        )

    initial = F.expr(
        "struct(0L AS at, array()::array<struct<start: long, end: long>> AS spans)"
    )
    return F.aggregate("messages", initial, accumulate_spans)["spans"]
