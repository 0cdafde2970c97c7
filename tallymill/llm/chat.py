"""Format conversations as training text with a chat template, validating turn order with a state machine.

The state is the role of the previous turn. Each turn is one transition, which emits the turn's segments
with their loss flags. Conversations are split into bounded parts of consecutive turns, each with its
own start state, so a very long conversation is distributed across many tasks.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.corpus import text_or_empty
from tallymill.operators.joins import skew_join
from tallymill.operators.ordering import add_row_numbers
from tallymill.workspace import persist_as_table

START = None


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash is
    inserted after the first character of each control string (the three markers and ``reserved``).
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]")
    # The roles allowed next in each state, and the states in which a conversation may end.
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final_states: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no opening character inside."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.controls))
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def allows(self, state: Column, role: Column) -> Column:
        checks = (
            F.when(state.eqNullSafe(source), role.isin(*roles))
            for source, roles in self.transitions.items()
        )
        return F.coalesce(*checks, F.lit(False))

    def segments(self, role: Column, text: Column) -> Column:
        is_loss_role = role.isin(*self.loss_roles)
        no_loss = F.lit(False)
        turn_segments = (
            (
                F.concat(
                    F.lit(self.turn_start), self.escape(role), F.lit(self.role_end)
                ),
                no_loss,
            ),
            (self.escape(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role if self.loss_on_turn_end else no_loss),
        )
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in turn_segments
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs."""
        turn_start, role_end, turn_end = map(re.escape, self.controls[:3])
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )


def unescape(text: Column) -> Column:
    """Undo ``ChatTemplate.escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def concat_segments(segments: Column) -> Column:
    """Concatenate the text of ``segments``."""
    return F.array_join(segments["text"], "")


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one output row per conversation part.

    Returns ``conv_id``, ``part`` (zero-based), ``parts`` (the part count), ``segments`` (``text`` and ``loss``),
    ``bad_turns`` (the number of invalid transitions) and ``ends_well`` (whether the final state is valid;
    null except in the last part). An invalid turn is still rendered, and its role becomes the next state.
    Each part has at most ``turns_per_part`` turns, and only conversations over that limit are split.

    Null roles and texts become empty strings. Null turn numbers sort last. Turns with the same number,
    including duplicate rows, are all kept and ordered by role and text. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be at least 1, not {turns_per_part}")
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit((1 << 63) - 1))
    turns = conversations.select(
        "conv_id",
        turn_number.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = _assign_parts(turns, turns_per_part)

    turn_struct = F.when(F.col("turn").isNotNull(), F.struct("turn", "role", "text"))
    parts = (
        turns.unionByName(_get_part_start_states(turns), allowMissingColumns=True)
        .groupBy("conv_id", "stretch", "share")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.max("entry_state").alias("entry_state"),
            F.coalesce(F.max("part"), F.lit(0)).alias("part"),
            F.coalesce(F.max("parts"), F.lit(1)).alias("parts"),
        )
    )

    def apply_transition(acc: Column, turn: Column) -> Column:
        is_invalid = ~template.allows(acc["state"], turn["role"])
        return F.struct(
            turn["role"].alias("state"),
            (acc["bad_turns"] + is_invalid.cast("int")).alias("bad_turns"),
        )

    validation = F.aggregate(
        "turns",
        F.struct(F.col("entry_state").alias("state"), F.lit(0).alias("bad_turns")),
        apply_transition,
    )
    return parts.withColumn("machine", validation).select(
        "conv_id",
        "part",
        "parts",
        F.flatten(
            F.transform(
                "turns", lambda turn: template.segments(turn["role"], turn["text"])
            )
        ).alias("segments"),
        "machine.bad_turns",
        F.when(
            F.expr("part = parts - 1"),
            F.col("machine.state").isin(*template.final_states),
        ).alias("ends_well"),
    )


def _assign_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Add ``stretch`` and ``share``, which identify and order parts of at most ``part_size`` turns each.

    Long conversations are flagged ``divided`` and bucketed by turn number (``stretch``) without sorting.
    Only buckets that are oversized due to duplicate or null turn numbers are ranked with a distributed
    sort and split into sub-buckets (``share``).
    """

    def with_bucket_key(df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.concat_ws(":", "conv_id", "stretch"))

    def find_oversized_keys(df: DataFrame) -> DataFrame:
        return persist_as_table(
            df.groupBy("key").count().filter(F.col("count") > part_size)
        )

    turns = with_bucket_key(
        turns.withColumns(
            {"stretch": F.lit(0), "share": F.lit(0), "divided": F.lit(False)}
        )
    )
    if (long_convs := find_oversized_keys(turns)).isEmpty():
        return turns
    turns = (
        skew_join(turns, long_convs, ["key"], "left")
        .withColumn("divided", F.col("count").isNotNull())
        .drop("count")
    )
    turns = with_bucket_key(
        turns.withColumn(
            "stretch",
            F.when(F.col("divided"), F.expr(f"turn div {part_size}")).otherwise(0),
        )
    )
    if (oversized_buckets := find_oversized_keys(turns)).isEmpty():
        return turns
    with_counts = skew_join(turns, oversized_buckets, ["key"], "left")
    skewed_turns = persist_as_table(
        with_counts.filter("count IS NOT NULL").withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    ranked = add_row_numbers(
        skewed_turns, ["turn", "role", "text", "row_id"], "rank", within=["key"]
    )
    rebucketed = ranked.withColumn("share", F.expr(f"rank div {part_size}"))
    return (
        with_counts.filter("count IS NULL")
        .select(turns.columns)
        .union(rebucketed.select(turns.columns))
    )


def _get_part_start_states(turns: DataFrame) -> DataFrame:
    """Return the previous part's end state for each part of a multi-part conversation, without reading text."""
    conv_window = Window.partitionBy("conv_id")
    ordered_window = conv_window.orderBy("stretch", "share")
    return (
        turns.filter("divided")
        .groupBy("conv_id", "stretch", "share")
        .agg(F.max(F.struct("turn", "role"))["role"].alias("exit_state"))
        .select(
            "conv_id",
            "stretch",
            "share",
            F.lag("exit_state").over(ordered_window).alias("entry_state"),
            (F.row_number().over(ordered_window) - 1).alias("part"),
            F.count("*").over(conv_window).alias("parts"),
        )
        .filter("parts > 1")
    )
