"""Formatting pairs of conversations for preference training.

The turns that a chosen and a rejected conversation start with are rendered once, as the prompt. What
follows on each side is its completion, with a mask that marks the characters to learn from. Turns are
shuffled once, and only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hirehouse.functions.columns import named
from hirehouse.llm.columns import prefix_scan, text_or_empty
from hirehouse.operators.frames import broadcast_if_small, lookup
from hirehouse.operators.ranking import with_running_total
from hirehouse.session import write_through

SIDES = ("chosen", "rejected")

TURNS_PER_ROW = 2_000


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``after_role``, its text and ``closing``. The default is ChatML.

    A model learns from the text and closing of the turns of ``learned_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learned_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """An array of turns as one text."""
        return array_join(
            transform(turns, lambda turn: concat(self._header(turn), self._body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """The ``start`` and exclusive ``end``, in code points, of what is learned from the rendered turns."""

        def learned(turn: Column, end: Column) -> Column:
            span = struct(
                (end - length(self._body(turn))).alias("start"), end.alias("end")
            )
            return when(turn["role"] == self.learned_role, span)

        ends = prefix_scan(
            transform(
                turns,
                lambda turn: length(self._header(turn)) + length(self._body(turn)),
            )
        )
        return array_compact(zip_with(turns, ends, learned))

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Pair the conversations of two tables of turns (id, ``turn``, ``role``, ``text``) by id and render them.

    A row holds the id, ``part``, ``prompt_turns``, ``prompt``, the completions ``chosen`` and ``rejected``,
    their ``chosen_mask`` and ``rejected_mask``, and ``trainable``: whether both have something to learn.
    A pair is one row with ``part`` 0. One with more than ``turns_per_row`` turns on a side goes on in further
    parts, whose prompts and completions join up to the whole, so that no task has to hold it.

    Turns are compared by role and whole text, in order of ``turn`` with null last and ties by role and text.
    A null text is empty, a null role is the template's ``missing_role``, a null id is an id like any other,
    and repeated rows count once. Equal conversations are all prompt, and one without a counterpart has
    none. Other columns are ignored, and empty tables give no rows.
    """
    turns = _prepare_turns(chosen, "chosen", template, id_column).union(
        _prepare_turns(rejected, "rejected", template, id_column)
    )
    sizes = turns.groupBy("id", "side").count()
    long_ids = broadcast_if_small(
        sizes.filter(col("count") > turns_per_row).select("id").distinct()
    )
    short = lookup(turns, long_ids, ["id"], "left_anti", match_nulls=True)
    pairs = _align_turns(short.withColumn("part", lit(0).cast("long")))
    if not long_ids.isEmpty():
        pairs = pairs.unionByName(
            _align_turns_chunked(
                lookup(turns, long_ids, ["id"], "left_semi", True), turns_per_row
            )
        )

    shared = col("prompt_turns")
    rest = {side: F.slice(side, shared + 1, size(side)) for side in SIDES}
    rendered = pairs.select(
        col("id").alias(id_column),
        "part",
        shared,
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        *(template.render(rest[side]).alias(side) for side in SIDES),
        *(template.mask(rest[side]).alias(f"{side}_mask") for side in SIDES),
    )
    return rendered.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _prepare_turns(
    df: DataFrame, side: str, template: ChatTemplate, id_column: str
) -> DataFrame:
    role = coalesce("role", lit(template.missing_role))
    turns = df.select(named(id_column), lit(side), "turn", role, text_or_empty("text"))
    return turns.toDF("id", "side", "turn", "role", "text")


def _align_turns(turns: DataFrame) -> DataFrame:
    """Per id and part, the turns of each side in order, and how many of them agree as ``prompt_turns``."""
    turn = struct(isnull("turn").alias("is_unnumbered"), "turn", "role", "text")
    sides = (
        sort_array(collect_set(when(col("side") == side, turn))).alias(side)
        for side in SIDES
    )
    agree = zip_with(
        *SIDES,
        lambda one, other: one["role"].eqNullSafe(other["role"])
        & one["text"].eqNullSafe(other["text"]),
    )
    common = array_position(array_append(agree, False), False) - 1
    return (
        turns.groupBy("id", "part")
        .agg(*sides)
        .withColumn("prompt_turns", common.cast("int"))
    )


def _align_turns_chunked(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """As :func:`_side_by_side` for long pairs. Turns that agree after the first difference are no prompt."""
    numbered = with_running_total(
        turns.distinct(), ["id", "side"], ["turn", "role", "text"], lit(1), "place"
    )
    parts = write_through(
        _align_turns(
            numbered.withColumn("part", expr(f"(place - 1) DIV {turns_per_row}"))
        )
    )
    differing = parts.filter("prompt_turns < greatest(size(chosen), size(rejected))")
    forks = differing.groupBy("id").agg(F.min("part").alias("fork"))
    forked = lookup(parts, forks, ["id"], match_nulls=True)
    return forked.withColumn(
        "prompt_turns", expr("IF(part > fork, 0, prompt_turns)")
    ).drop("fork")
