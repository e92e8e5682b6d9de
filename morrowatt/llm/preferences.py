"""Formatting of chosen/rejected conversation pairs for preference training."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from morrowatt.llm import arrays
from morrowatt.llm.tokens import Encoder, broadcast_encoder

SIDES = ("chosen", "rejected")
TRAINED_ROLE = "assistant"
DEFAULT_ROLE = "user"
ENCODE_BATCH_SIZE = 1024

IDS = pa.list_(pa.int32())
MASK = pa.list_(pa.int8())
PAIRS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "prompt_turns": pa.int32(),
        "prompt": pa.string(),
        "prompt_ids": IDS,
        "chosen": pa.string(),
        "chosen_ids": IDS,
        "chosen_mask": MASK,
        "rejected": pa.string(),
        "rejected_ids": IDS,
        "rejected_mask": MASK,
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``header`` (with the role in place of ``%s``), text, ``end`` and ``separator``."""

    header: str = "<|im_start|>%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def segments(self, turns: Column) -> Column:
        """Render turns as ``text`` segments, flagging the assistant's text and end marker as ``trained``."""

        def make_segment(text: Column, is_trained: Column) -> Column:
            return F.struct(text.alias("text"), is_trained.alias("trained"))

        def render_turn(turn: Column) -> Column:
            return F.array(
                make_segment(F.format_string(self.header, turn["role"]), F.lit(False)),
                make_segment(
                    F.concat(turn["text"], F.lit(self.end)),
                    turn["role"] == TRAINED_ROLE,
                ),
                make_segment(F.lit(self.separator), F.lit(False)),
            )

        return F.flatten(F.transform(turns, render_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs by matching two conversation tables (``conv_id``, ``turn``, ``role``, ``text``) on id.

    The longest common prefix of turns is rendered once, as ``prompt``; the remaining turns of each side are its
    completion. Returns ``conv_id``, ``part``, ``prompt_turns``, the texts ``prompt``, ``chosen`` and ``rejected`` with
    their token ``_ids``, and a loss ``_mask`` for each completion that is 1 on assistant tokens. Headers and texts are
    tokenized separately, so no token crosses a mask boundary and text that looks like a header cannot affect the mask.

    A pair produces one row, ``part`` 0, unless its turn numbers reach ``turns_per_row``. It is then split across several
    rows, whose columns should be concatenated in order; nothing is truncated. A null role defaults to ``user`` and null
    text to the empty string. Rows are deduplicated, null turn numbers sort first, and ties are broken by role and text.
    Identical conversations have empty completions, and a missing side is treated as having no turns. Rows with a null
    id are dropped, other columns are ignored, and empty input produces no rows.
    """
    turns = _select_turns(chosen, "chosen", turns_per_row).unionByName(
        _select_turns(rejected, "rejected", turns_per_row)
    )
    parts = turns.groupBy("conv_id", "part").agg(
        *(_sorted_messages(side) for side in SIDES)
    )
    divergence_df = parts.select(
        "conv_id",
        "part",
        F.when(F.col("chosen") != F.col("rejected"), F.col("part")).alias("fork"),
    )
    divergence_df = divergence_df.withColumn(
        "fork", F.min("fork").over(Window.partitionBy("conv_id"))
    )
    common_prefix_len = (
        F.array_position(
            F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
        )
        - 1
    )
    part = F.col("part")
    first_divergent_part = F.col("fork")
    prompt_len = F.col("prompt_turns")
    prompt_turns = (
        F.when(part > first_divergent_part, 0)
        .when(part == first_divergent_part, common_prefix_len)
        .otherwise(F.size("chosen"))
        .cast("int")
    )
    parts = parts.join(divergence_df, ["conv_id", "part"]).withColumn(
        "prompt_turns", prompt_turns
    )
    rendered_df = parts.select(
        "conv_id",
        part,
        prompt_len,
        template.segments(F.slice("chosen", 1, prompt_len)).alias("prompt"),
        *(
            template.segments(F.slice(side, prompt_len + 1, F.size(side))).alias(side)
            for side in SIDES
        ),
    )
    encoder = broadcast_encoder(chosen.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ENCODE_BATCH_SIZE):
                *passthrough_cols, prompt, chosen_completion, rejected_completion = (
                    batch.slice(start, ENCODE_BATCH_SIZE).columns
                )
                prompt, chosen_completion, rejected_completion = (
                    _encode_segments(encoder.value, segments)
                    for segments in (prompt, chosen_completion, rejected_completion)
                )
                yield from arrays.make_table(
                    PAIRS_SCHEMA,
                    *passthrough_cols,
                    *prompt[:2],
                    *chosen_completion,
                    *rejected_completion,
                ).to_batches()

    return rendered_df.mapInArrow(encode_batches, from_arrow_schema(PAIRS_SCHEMA))


def _select_turns(conversations: DataFrame, side: str, turns_per_row: int) -> DataFrame:
    def clean_string(column: str, default: str) -> Column:
        return F.make_valid_utf8(
            F.coalesce(F.col(column).cast("string"), F.lit(default))
        ).alias(column)

    turn = F.col("turn").cast("long")
    return conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(turn / turns_per_row), F.lit(0)).alias("part"),
        F.lit(side).alias("side"),
        turn,
        F.struct(clean_string("role", DEFAULT_ROLE), clean_string("text", "")).alias(
            "message"
        ),
    )


def _sorted_messages(side: str) -> Column:
    distinct_turns = F.collect_set(
        F.when(F.col("side") == side, F.struct("turn", "message"))
    )
    return F.sort_array(distinct_turns)["message"].alias(side)


def _encode_segments(
    encoder: Encoder, segments: pa.ListArray
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the concatenated text, token ids and loss mask for each list of segments."""
    flat_segments = segments.flatten()
    bounds = arrays.bounds_from_sizes(segments.value_lengths().to_numpy())
    token_ids, token_bounds = encoder.encode(flat_segments.field("text"))
    mask = np.repeat(
        flat_segments.field("trained").cast(pa.int8()).to_numpy(), np.diff(token_bounds)
    )
    text = pc.binary_join(arrays.to_list_array(flat_segments.field("text"), bounds), "")
    return (
        text,
        arrays.to_list_array(token_ids, token_bounds[bounds]),
        arrays.to_list_array(mask, token_bounds[bounds]),
    )
