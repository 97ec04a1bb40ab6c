"""Format pairs of chosen and rejected conversations for preference training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.frames import join_skewed_groups, broadcast_if_small
from isohyet.operators.frames import with_column_computed_once, union_by_name
from isohyet.operators.ordering import number_large_groups
from isohyet.sources.scratch import materialize

TURNS_PER_ROW = 256
# The intermediate column that holds each side's turns.
_TURN_COLUMNS = {"chosen": "chosen_turns", "rejected": "rejected_turns"}


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``begin``, role, ``after_role``, text, ``end`` and ``after_end``. Defaults to ChatML."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns,
            lambda turn: F.concat(
                self._head(turn), self._body(turn), F.lit(self.after_end)
            ),
        )
        return F.array_join(rendered, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the character spans of the trained role's text in the rendered turns, including ``end`` markers."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._head(turn))
            end = start + F.length(self._body(turn))
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.after_end)).alias("length"), spans.alias("spans")
            )

        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(turns, initial, add_turn, lambda acc: acc["spans"])

    def is_forged_in(self, turns: Column) -> Column:
        """Check whether any role or text contains a template marker, which could inject extra turns."""
        content = F.array_join(
            F.transform(
                turns, lambda turn: F.concat_ws(" ", turn["role"], turn["text"])
            ),
            " ",
        )
        return F.exists(
            F.lit([marker for marker in (self.begin, self.end) if marker]),
            lambda x: content.contains(x),
        )

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.begin), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
    key: str = "conv_id",
) -> DataFrame:
    """Pair two DataFrames of ``turn`` number, ``role`` and ``text`` by key, and render each pair.

    ``prompt`` is the longest common prefix of turns, compared by role and text, and ``prompt_turns`` is its length.
    ``chosen`` and ``rejected`` hold each side's remaining turns, so appending either to the prompt gives that full
    conversation. ``chosen_mask`` and ``rejected_mask`` list the zero-based character spans of the completion on which
    loss is computed. ``status`` is ``ok`` or the reason the pair is unusable for training: ``identical`` sides, a
    completion with ``no_answer`` (for example, when a side is missing), or a ``forged_marker`` in any text.

    Each row holds up to ``turns_per_row`` turns per side, so no task has to hold all of a long pair. Longer pairs span
    several rows with the same status; concatenate their texts in ``part`` order. Individual texts are never split.

    Null texts become empty strings, null roles become the template's ``missing_role``, and key matching is null-safe.
    Turns are sorted by number with nulls first, then by role and text, and duplicate rows are dropped.
    Other columns are ignored, and empty inputs return no rows.
    """
    sides = zip(_TURN_COLUMNS, (chosen, rejected))
    turns = union_by_name(
        df.select(key, "turn", "role", "text", F.lit(side).alias("side"))
        for side, df in sides
    )
    return format_sides(turns, template, turns_per_row, key)


def format_sides(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
    key: str = "conv_id",
) -> DataFrame:
    """Like ``format_preferences``, but for a single DataFrame whose ``side`` column is ``chosen`` or ``rejected``.

    A turn with a null or unrecognized side belongs to both. Sides that are stored together are shuffled as one
    record, in which their shared turns compress well.
    """
    parts = _build_pair_parts(
        _explode_turns_by_side(turns, template, key), template, turns_per_row
    )
    divergence_index = F.col("fork")
    prompt_turns = F.col("prompt_turns")
    prefix_length = F.least(
        divergence_index - F.col("offset"), F.size(_TURN_COLUMNS["chosen"])
    )
    parts = parts.withColumn(
        "prompt_turns", F.greatest(prefix_length, F.lit(0)).cast("int")
    )

    completions = {
        side: F.slice(column, prompt_turns + 1, F.size(column))
        for side, column in _TURN_COLUMNS.items()
    }
    status = (
        F.when(F.col("forged"), "forged_marker")
        .when(divergence_index.isNull(), "identical")
        .when(
            (F.col("last_chosen_answer") >= divergence_index)
            & (F.col("last_rejected_answer") >= divergence_index),
            "ok",
        )
        .otherwise("no_answer")
    )
    return parts.select(
        F.col("pair.id").alias(key),
        "part",
        "prompt_turns",
        template.render(F.slice(_TURN_COLUMNS["chosen"], 1, prompt_turns)).alias(
            "prompt"
        ),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_spans(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        status.alias("status"),
    )


def _explode_turns_by_side(
    df: DataFrame, template: ChatTemplate, key: str
) -> DataFrame:
    turn = F.struct(
        F.col("turn").cast("long").alias("number"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Wrap the key in a struct to make joins null-safe.
    pair_key = F.struct(F.col(key).alias("id"))
    sides = F.when(F.col("side").isin(*_TURN_COLUMNS), F.array("side")).otherwise(
        F.lit(list(_TURN_COLUMNS))
    )
    return df.select(
        pair_key.alias("pair"), F.explode(sides).alias("side"), turn.alias("turn")
    )


def _build_pair_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Return the output of ``_aggregate_turns``, with pair-level statistics attached to every part.

    A pair that fits in one row is shuffled once. Only longer pairs need their turns numbered first.
    """
    turns = turns.withColumns(
        {"pair_hash": F.xxhash64("pair"), "part": F.lit(0).cast("long")}
    )
    lengths = turns.groupBy("pair_hash").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in _TURN_COLUMNS)
    )
    long_pairs = materialize(
        lengths.filter(F.greatest(*_TURN_COLUMNS) > turns_per_row).select("pair_hash"),
        "long-pairs",
    )
    if long_pairs.isEmpty():
        return _aggregate_turns(turns, template, turns_per_row)

    long_pairs = broadcast_if_small(long_pairs)
    short_pairs = _aggregate_turns(
        turns.join(long_pairs, "pair_hash", "left_anti"), template, turns_per_row
    )
    long_pair_turns = turns.join(long_pairs, "pair_hash", "left_semi").distinct()
    numbered_df = number_large_groups(long_pair_turns, ["pair", "side"], ["turn"])
    numbered_df = numbered_df.withColumn(
        "part", F.floor((F.col("position") - 1) / turns_per_row)
    )
    parts = materialize(
        _aggregate_turns(numbered_df, template, turns_per_row), "long-pairs"
    )
    pair_stats = parts.groupBy("pair").agg(
        F.count("*").alias("size"),
        F.min("fork").alias("fork"),
        *(
            F.max(name).alias(name)
            for name in ("last_chosen_answer", "last_rejected_answer", "forged")
        ),
    )
    parts = join_skewed_groups(
        parts.select("pair", "part", "offset", *_TURN_COLUMNS.values()),
        pair_stats,
        "pair",
        "size",
    )
    return short_pairs.unionByName(parts.drop("size"))


def _aggregate_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Collect each part's turns, and locate the first differing turn (``fork``) and each side's last answer.

    Positions are zero-based turn indices from the start of the pair, and ``offset`` is the part's first index.
    ``forged`` flags parts whose turns contain a template marker.
    """
    turn_arrays = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            column
        )
        for side, column in _TURN_COLUMNS.items()
    ]
    parts = with_column_computed_once(
        turns.groupBy("pair", "part").agg(*turn_arrays),
        "alike",
        _common_prefix_length(),
    )
    offset = F.col("part") * turns_per_row
    prefix_length = F.col("alike")
    stats = {
        "offset": offset,
        "fork": F.when(
            prefix_length < F.greatest(*map(F.size, _TURN_COLUMNS.values())),
            offset + prefix_length,
        ),
    }
    for side, column in _TURN_COLUMNS.items():
        position_from_end = F.array_position(
            F.reverse(F.col(column)["role"]), template.trained_role
        )
        stats[f"last_{side}_answer"] = F.when(
            position_from_end > 0, offset + F.size(column) - position_from_end
        )
    stats["forged"] = template.is_forged_in(F.concat(*_TURN_COLUMNS.values()))
    return parts.withColumns(stats).drop("alike")


def _common_prefix_length() -> Column:
    def turns_match(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    return (
        F.array_position(
            F.array_append(F.zip_with(*_TURN_COLUMNS.values(), turns_match), False),
            False,
        )
        - 1
    ).cast("int")
