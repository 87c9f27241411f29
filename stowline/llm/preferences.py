"""Format chosen/rejected conversation pairs for preference training using only built-in SQL functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stowline.operators.joins import join_on
from stowline.operators.sequences import ChunkedKeyedWindow
from stowline.scratch import materialize_as_parquet

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles included in the training loss. Defaults follow ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            suffix = lit(self.end_of_turn + self.between_turns)
            return concat(
                lit(self.before_role),
                turn["role"],
                lit(self.after_role),
                turn["text"],
                suffix,
            )

        return array_join(transform(turns, render_turn), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans of the trained roles' text in the rendered turns, including each end-of-turn marker."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["length"]
                + len(self.before_role)
                + length(turn["role"])
                + len(self.after_role)
            )
            end = start + length(turn["text"]) + len(self.end_of_turn)
            with_span = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), with_span).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.between_turns)).alias("length"), spans.alias("spans")
            )

        initial = struct(lit(0), array()).cast(
            "struct<length:int,spans:array<struct<start:int,end:int>>>"
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate | None = None,
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each pair's common prefix as ``prompt`` and the remaining turns as ``chosen`` and ``rejected``.

    Both inputs contain turns (``conv_id``, ``turn``, ``role``, ``text``) and are paired by ``conv_id``. Turns match
    if their role and text are equal. ``chosen_spans`` and ``rejected_spans`` are the half-open ``[start, end)`` code
    point ranges of each completion that count towards the loss; everything else is masked. ``prompt_turns``,
    ``chosen_turns`` and ``rejected_turns`` are the turn counts of the three texts.

    Each pair normally produces one row with ``part`` 0. To avoid collecting a very large conversation into one row,
    those with more than ``turns_per_part`` turns are split across rows whose texts concatenate in ``part`` order.

    Turns are deduplicated and ordered by turn number (nulls first), role and text. A null role defaults to the
    template's ``missing_role``, null text is treated as empty, and ``conv_id`` matching is null-safe. An unmatched
    conversation has an empty prompt, and identical conversations have empty completions. Text is not escaped, but
    delimiters inside it do not affect the spans. Other columns are ignored, and empty inputs give an empty result.
    """
    template = template or ChatTemplate()
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    turn = struct(
        col("turn").cast("long").alias("number"), role.alias("role"), text.alias("text")
    ).alias("turn")
    sides = (
        df.select("conv_id", lit(side).alias("side"), turn)
        for df, side in zip((chosen, rejected), _SIDES)
    )
    turns = DataFrame.union(*sides)

    turn_counts = turns.groupBy("conv_id", "side").count()
    long_ids = materialize_as_parquet(
        turn_counts.where(col("count") > turns_per_part).select("conv_id")
    )
    short_convs, long_convs = (
        join_on(turns, long_ids, ["conv_id"], how, nulls_match=True)
        for how in ("anti", "semi")
    )
    parts = _compare_turns(short_convs.withColumn("part", lit(0).cast("long")))
    if not long_ids.isEmpty():
        parts = parts.unionByName(_compare_turns_in_parts(long_convs, turns_per_part))

    columns = [
        "prompt_turns",
        template.render(F.slice("chosen", 1, "prompt_turns")).alias("prompt"),
    ]
    for side in _SIDES:
        completion = F.slice(side, col("prompt_turns") + 1, size(side))
        columns += [
            size(completion).alias(f"{side}_turns"),
            template.render(completion).alias(side),
            template.loss_spans(completion).alias(f"{side}_spans"),
        ]
    return parts.select("conv_id", "part", *columns)


def _compare_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns for each ``part`` and compute the length of their common prefix."""
    sides = (
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in _SIDES
    )
    matches = zip_with(
        *_SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    prefix_len = array_position(array_append(matches, False), False) - 1
    return (
        turns.groupBy("conv_id", "part")
        .agg(*sides)
        .withColumn("prompt_turns", prefix_len.cast("int"))
    )


def _compare_turns_in_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Compare conversations in parts split by turn position. The prompt ends in the first part whose sides differ."""
    numbered = (
        ChunkedKeyedWindow.of(turns.distinct(), ["conv_id", "side"], ["turn"])
        .with_position("place")
        .rows
    )
    parts = _compare_turns(
        numbered.withColumn("part", expr(f"(place - 1) div {turns_per_part}"))
    )
    differing = parts.where(col("prompt_turns") < greatest(*map(size, _SIDES)))
    first_diffs = differing.groupBy("conv_id").agg(F.min("part").alias("fork"))
    prefix_len = when(col("part") > col("fork"), 0).otherwise(col("prompt_turns"))
    return (
        join_on(parts, first_diffs, ["conv_id"], "left", nulls_match=True)
        .withColumn("prompt_turns", prefix_len)
        .drop("fork")
    )
