"""Chat formatting from event logs: replay streamed deltas, edits and regenerations, then render the final messages.

An event has `conv_id`, the `turn` and `message_id` of its message, a sequence number `seq`, a `kind`, a `role`
and a `text`. Logs are shuffled once, by conversation and turn range, so even a skewed conversation with a third
of all events is processed by many tasks. Concatenating its rendered parts in order gives its full text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    floor,
    length,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from pharmalake.functions.text import null_to_empty

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
PART_KEY = ("conv_id", "part")
MESSAGE_KEY = (*PART_KEY, "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats a turn as `role_start`, role, `role_end`, newline, text, `turn_end`, newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of these markers
    and the `reserved` ones. This prevents message content from injecting a turn, and is fully reversible.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        if any(
            len(marker) < 2 or "\\" in marker or "\n" in marker for marker in self.marks
        ):
            raise ValueError(
                "a mark needs two characters or more, and may hold no backslash or line feed"
            )

    @property
    def marks(self) -> tuple[str, ...]:
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        marker_start_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.marks
        )
        return regexp_replace(text, rf"\\|{marker_start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse rendered text into the unescaped `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role_and_text = split(
                substr(turn, lit(len(self.role_start) + 1)),
                re.escape(f"{self.role_end}\n"),
                2,
            )
            return struct(
                self.unescape(role_and_text[0]).alias("role"),
                self.unescape(role_and_text[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(f"{self.turn_end}\n")), ""),
            parse_turn,
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape each span of rendered text."""
        return transform(
            spans,
            lambda span: self.unescape(substr(formatted, span.start + 1, span.length)),
        )


def apply_message_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay events into final messages with `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    A 'delta' appends its text. 'message', 'edit' and 'regenerate' replace the text, and 'delete' removes the message
    until one of those follows. Unknown or null kinds and extra columns are ignored. An event affects only its own
    message: a client that discards later turns must log their deletion. The latest non-null role is used.

    Events are deduplicated and applied in `seq` order, nulls first. On ties, deltas come last, then kind and text
    determine the order. Null texts and roles become empty strings, and null keys are grouped like any other value.
    """
    is_delta = col("kind") == DELTA
    latest_first = Window.partitionBy(*MESSAGE_KEY).orderBy(
        *map(desc, ("seq", is_delta, "kind", "text", "role"))
    )
    is_superseded = (
        count_if(~is_delta).over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    is_current = ~col("superseded")
    chunks = sort_array(
        collect_list(when(is_current, struct("age", "text"))), asc=False
    )
    last_role = min_by("role", when(col("role").isNotNull(), col("age")))
    return (
        events.select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .filter(col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .withColumn("part", floor(col("turn") / turns_per_part))
        .repartition(*PART_KEY)
        .distinct()
        .withColumns(
            {"age": row_number().over(latest_first), "superseded": is_superseded}
        )
        .groupBy(*MESSAGE_KEY)
        .agg(
            null_to_empty(last_role).alias("role"),
            array_join(chunks.text, "").alias("text"),
            bool_or(is_current & (col("kind") == DELETE)).alias("deleted"),
        )
        .filter(~col("deleted"))
        .drop("deleted")
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    train_turn_end: bool = False,
) -> DataFrame:
    """Render each conversation part, returning `n_turns`, the `formatted` text and its `loss_spans`.

    Each span gives the zero-based `start` and `length`, in code points, of a trained role's text, including the end
    marker if `train_turn_end` is set. Messages are ordered by turn, then role and text. Those with a null turn
    form the null part, which comes last. A conversation with no messages produces no rows.
    """
    header = concat(
        lit(template.role_start),
        template.escape(col("role")),
        lit(f"{template.role_end}\n"),
    )
    turn_text = concat(header, "body", lit(f"{template.turn_end}\n"))
    preceding_window = (
        Window.partitionBy(*PART_KEY)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    loss_span = struct(
        (col("start") + length(header)).cast("int").alias("start"),
        (length("body") + train_turn_end * len(template.turn_end)).alias("length"),
    )
    turns = sort_array(collect_list(struct("start", turn_text.alias("text"))))
    return (
        messages.withColumn("body", template.escape(col("text")))
        .withColumn(
            "start", coalesce(F.sum(length(turn_text)).over(preceding_window), lit(0))
        )
        .groupBy(*PART_KEY)
        .agg(
            count("*").alias("n_turns"),
            array_join(turns.text, "").alias("formatted"),
            sort_array(
                collect_list(when(col("role").isin(*trained_roles), loss_span))
            ).alias("loss_spans"),
        )
    )
