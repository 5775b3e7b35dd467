r"""Format conversations as training text that is verified to parse back into the same turns.

    conversation = turn*
    turn         = opening role separator text closing "\n"

Role and text must not contain an opening or closing marker, and in both a backslash escapes the
next character. Each turn is rendered unescaped, parsed and compared with the original. On a
mismatch, it is retried at the next escape level: first its backslashes are doubled, then its
markers are escaped, as in `<\/turn>`. Most turns are therefore left verbatim.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.texts import let, or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by three markers, with methods to render and parse it."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in vars(self).values()):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        for marker in (self.separator, self.closing):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} can overlap itself, so it cannot end a field"
                )

    def segments(self, turn: Column) -> tuple[Column, Column, Column]:
        """Return the prefix, text and suffix of a turn whose `role` and `text` are already escaped."""
        prefix = F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))
        return prefix, turn["text"], F.lit(f"{self.closing}\n")

    def parse(self, rendered: Column) -> Column:
        """Parse into an array of unescaped `role` and `text` structs, or null if malformed."""

        def parse_chunks(chunks: Column) -> Column:
            parsed = F.transform(
                F.slice(chunks, 1, F.array_size(chunks) - 1), self._parse_turn
            )
            validated = let(
                parsed, lambda turns: F.when(F.forall(turns, F.isnotnull), turns)
            )
            return F.when(F.element_at(chunks, -1) == "", validated)

        return let(F.split(rendered, re.escape(f"{self.closing}\n")), parse_chunks)

    def escape(self, role: Column, text: Column) -> Column:
        """Return `role`, `text` and `level` for the lowest escape level that round-trips."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def check_round_trip(turn: Column) -> Column:
            return F.when(self.parse(F.concat(*self.segments(turn))) == expected, turn)

        markers = [self.opening, self.closing]
        escape_levels = [
            (role, text),
            (_escape_backslashes(role), _escape_backslashes(text)),
            (
                _escape_markers(_escape_backslashes(role), [*markers, self.separator]),
                _escape_markers(_escape_backslashes(text), markers),
            ),
        ]
        candidates = (
            F.struct(
                escaped_role.alias("role"),
                escaped_text.alias("text"),
                F.lit(level).alias("level"),
            )
            for level, (escaped_role, escaped_text) in enumerate(escape_levels)
        )
        error = F.raise_error(F.lit(f"a turn does not survive {self}"))
        return F.coalesce(*(let(turn, check_round_trip) for turn in candidates), error)

    def _parse_turn(self, chunk: Column) -> Column:
        def parse_fields(body: Column) -> Column:
            role, text = (
                F.split(body, re.escape(self.separator), 2)[index] for index in (0, 1)
            )
            has_unescaped_marker = body.contains(self.opening) | body.contains(
                self.closing
            )
            turn = F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
            return F.when(body.contains(self.separator) & ~has_unescaped_marker, turn)

        body = F.substr(chunk, F.lit(len(self.opening) + 1))
        return F.when(chunk.startswith(self.opening), let(body, parse_fields))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return one row per `conv_id` with its formatted `text`, `segments` and `escaped_turns`.

    `turns` has `conv_id`, `turn`, `role` and `text`. The segments define the loss mask: they
    concatenate to `text`, and `loss` is true only for the message text of `trained_roles`.

    Rows are ordered by `turn`, nulls last, with ties broken by escaped role and text. Duplicate
    rows become duplicate turns. A null role or text is treated as empty, and rows with a null
    `conv_id` form one conversation. Other columns are ignored; empty input gives empty output.

    Turns of any length are escaped and verified before the shuffle, but each conversation is
    collected into a single value. If that may be too large for a task, set `turns_per_part` to get
    one row per `part` instead. Each part covers that many consecutive turn numbers, and the parts
    concatenate to the full conversation text.
    """
    role, text = (
        F.make_valid_utf8(or_empty(name)).alias(name) for name in ("role", "text")
    )
    escaped = turns.select("conv_id", "turn", role, text).select(
        "conv_id", "turn", template.escape(F.col("role"), F.col("text")).alias("said")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "said"))
    )["said"]

    def build_masked_segments(turn: Column) -> Column:
        loss_mask = (
            F.lit(False),
            unescape(turn["role"]).isin(*trained_roles),
            F.lit(False),
        )
        pairs = zip(template.segments(turn), loss_mask, strict=True)
        return F.array(
            *(
                F.struct(segment.alias("text"), loss.alias("loss"))
                for segment, loss in pairs
            )
        )

    part_columns = (
        {"part": F.floor(F.col("turn") / turns_per_part)} if turns_per_part else {}
    )
    return (
        escaped.withColumns(part_columns)
        .groupBy("conv_id", *part_columns)
        .agg(sorted_turns.alias("turns"))
        .withColumn("segments", F.flatten(F.transform("turns", build_masked_segments)))
        .select(
            "conv_id",
            *part_columns,
            F.array_join("segments.text", "").alias("text"),
            "segments",
            F.array_size(F.array_remove("turns.level", 0)).alias("escaped_turns"),
        )
    )


def extract_trained_text(segments: Column | str) -> Column:
    """Unescape and concatenate the text of the segments where `loss` is true."""
    trained_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(trained_segments, lambda segment: unescape(segment["text"])), ""
    )


def unescape(text: Column) -> Column:
    """Remove backslash escaping from a role or text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_backslashes(text: Column) -> Column:
    return F.replace(text, F.lit("\\"), F.lit("\\\\"))


def _escape_markers(text: Column, markers: Sequence[str]) -> Column:
    """Insert a backslash after the first character of each marker, including overlapping matches."""
    pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    return F.regexp_replace(text, pattern, r"$0\\")
