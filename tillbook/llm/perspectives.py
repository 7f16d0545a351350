"""Chat transcripts from every participant's point of view, with the spans that a model is trained on.

In each rendering one speaker is the assistant, all others are users with a name, and system turns stay what
they are. Only built-in functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode_outer,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.llm.frames import in_parts, broadcast_or_rebalance, with_struct_fields
from tillbook.operators.skew import sum_aggregate, with_running_aggregates
from tillbook.session import materialize

TURNS_PER_CHUNK = 512

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, a header, a line break, the text, ``closing`` and a line break."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant_header: str = "assistant"
    system_header: str = "system"
    user_header: str = "user name="
    unknown_name: str = "unknown"

    def defused(self, text: Column) -> Column:
        """The text with a space after the first character of each marker in it, so that it cannot forge a turn."""
        inside = (
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        )
        has_marker = text.contains(self.opening) | text.contains(self.closing)
        return when(has_marker, regexp_replace(text, "|".join(inside), " ")).otherwise(
            text
        )


CHAT_ML = ChatTemplate()


def render_conversation_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = CHAT_ML,
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render the turns (``conv_id``, ``turn``, the ``speaker`` column, ``text``) once for each participant.

    A row has ``conv_id``, ``perspective`` (who is the assistant), ``part``, ``part_start``, ``n_turns``, ``text``,
    ``loss_spans`` and ``n_loss_chars``. The spans, in code points from 0 and without their end, cover what the
    assistant says and its closing markers; everything else is masked. A conversation of more than ``part_turns`` turns
    comes in parts numbered from 0, which joined in order give the whole transcript, so no task holds all of it. A part
    begins at ``part_start`` of that transcript, so adding this to its spans places them there.

    Turns are ordered by number, nulls last, then by speaker and text; a repeated row is a repeated turn. A null
    text is empty. A null speaker is an unknown user and no participant. A conversation without participants is
    rendered once, with a null perspective and no spans. Turns with a null ``conv_id`` form one conversation.
    A very long turn is rendered whole, other columns are ignored, and an empty table stays empty.
    """
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    order = ["unnumbered", "turn", "speaker", "text"]
    turns = in_parts(turns, ["conversation"], order, part_turns)
    turns = turns.withColumn(
        "participant", when(~col("speaker").isin(*system_speakers), col("speaker"))
    )
    parts = turns.groupBy("conversation", "part").agg(
        sort_array(collect_list(struct(*order))).alias("turns"),
        collect_set("participant").alias("own"),
    )
    render = partial(_render_turn, system_speakers, template)
    # Only conversations of several parts need a join to know their participants.
    choice = when(isnull("perspective"), col("own")).otherwise(array("perspective"))
    placed = parts.join(
        _compute_part_starts(turns, render), ["conversation", "part"], "left"
    ).fillna({"part_start": 0})
    viewed = placed.withColumn("perspective", explode_outer(choice))
    rendered = transform("turns", lambda turn: render(turn, col("perspective")))
    return with_struct_fields(viewed, struct(rendered.alias("turns"))).select(
        "conversation.conv_id",
        "perspective",
        "part",
        "part_start",
        size("turns").cast("bigint").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
        aggregate(
            "turns.n_trained", lit(0).cast("bigint"), lambda total, n: total + n
        ).alias("n_loss_chars"),
    )


def _compute_part_starts(
    turns: DataFrame, render: Callable[[Column, Column], Column]
) -> DataFrame:
    """For conversations of several parts: the ``part_start`` of each part from each participant's ``perspective``.

    A part is as long as it would be without an assistant, but for the headers of the assistant's own turns. So the
    lengths follow from sums per speaker, and no text is shuffled for them.
    """

    def length(perspective: Column) -> Column:
        return F.sum(F.length(render(struct("speaker", "text"), perspective)["text"]))

    part = ["conversation", "part"]
    long = materialize(turns.filter("part = 1").select("conversation").distinct())
    if not (n_long := long.count()):
        return (
            turns.select(*part, "participant", "part")
            .toDF(*part, "perspective", "part_start")
            .limit(0)
        )
    spoken = materialize(
        turns.join(broadcast_or_rebalance(long, n_long), "conversation", "semi")
        .groupBy(*part, col("participant").alias("perspective"))
        .agg(
            length(lit(None)).alias("as_other"),
            length(col("participant")).alias("as_assistant"),
        )
    )
    cast = spoken.select("conversation", "perspective").dropna().distinct()
    views = (
        spoken.groupBy(part)
        .agg(F.sum("as_other").alias("length"))
        .join(broadcast_or_rebalance(cast, cast.count()), "conversation", "left")
        .join(spoken, [*part, "perspective"], "left")
        .withColumn(
            "length",
            col("length") + coalesce(col("as_assistant") - col("as_other"), lit(0)),
        )
        .select(struct("conversation", "perspective").alias("view"), "part", "length")
    )
    ends = with_running_aggregates(
        views, ["view"], ["part"], end=sum_aggregate(col("length"))
    )
    return ends.select(
        "view.*", "part", (col("end") - col("length")).alias("part_start")
    )


def _render_turn(
    system_speakers: Sequence[str],
    template: ChatTemplate,
    turn: Column,
    perspective: Column,
) -> Column:
    """The turn's ``text``, and how many characters before its final line break are trained on."""
    is_assistant = turn["speaker"] == perspective
    name = coalesce(
        regexp_replace(template.defused(turn["speaker"]), r"\v", " "),
        lit(template.unknown_name),
    )
    header = (
        when(is_assistant, template.assistant_header)
        .when(turn["speaker"].isin(*system_speakers), template.system_header)
        .otherwise(concat(lit(template.user_header), name))
    )
    body = concat(template.defused(turn["text"]), lit(template.closing))
    return struct(
        concat(lit(template.opening), header, lit("\n"), body, lit("\n")).alias("text"),
        when(is_assistant, F.length(body)).otherwise(0).alias("n_trained"),
    )


def _loss_spans(turns: Column) -> Column:
    def advance(so_far: Column, turn: Column) -> Column:
        length = so_far["length"] + F.length(turn["text"])
        span = struct(
            (length - 1 - turn["n_trained"]).alias("start"), (length - 1).alias("end")
        )
        spans = when(
            turn["n_trained"] > 0, concat(so_far["spans"], array(span))
        ).otherwise(so_far["spans"])
        return struct(length.alias("length"), spans.alias("spans"))

    nothing = struct(
        lit(0).cast("bigint").alias("length"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(turns, nothing, advance)["spans"]
