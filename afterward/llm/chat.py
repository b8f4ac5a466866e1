"""Format conversations for training using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged into a block by
array aggregation, and the blocks are concatenated. The format is reversible: ``parse_turns`` recovers the turns.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.llm.tasks import sanitize_text
from afterward.llm.text import SPANS_TYPE
from afterward.operators.joins import lookup
from afterward.operators.ordering import with_row_number
from afterward.sources.scratch import materialize_as_parquet


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that format a block as ``opening role body text [between text]... closing``.

    Within roles and message text, these tokens and the ``reserved`` tokens of other templates are escaped by adding
    a backslash after the first character, even if backslashes are already there. All other text is unchanged.
    """

    opening: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    between: str = "<|im_next|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        tail_chars = {char for token in self.controls for char in token[1:]}
        ambiguous = any(
            sum(other.startswith(token) for other in self.controls) > 1
            for token in self.controls
        )
        if (
            min(map(len, self.controls)) < 2
            or ambiguous
            or first_chars & tail_chars
            or "\\" in first_chars | tail_chars
        ):
            raise ValueError(
                "control strings must differ, hold no backslash, and start with a character of their own"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.body, self.between, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            for token in self.controls
        ]
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        patterns = [
            rf"(?<={re.escape(token[0])}\\)(?=\\*{re.escape(token[1:])})"
            for token in self.controls
        ]
        return F.regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` to ``conv_id, segment, whole, formatted, loss_spans``.

    ``loss_spans`` are the code point ranges in ``formatted`` that contain text from ``trained_roles``. Each
    conversation produces one row with ``whole`` set to true, unless it exceeds ``turns_per_segment`` turns. Longer
    ones are split into segments that are formatted independently and concatenate to the full conversation.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are retained. A null role
    or text becomes an empty string, rows with a null ``conv_id`` form one conversation, extra columns are ignored,
    and empty input produces empty output.
    """
    sanitized_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sort_cols = sanitized_df.columns[1:]
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols)))
    group_cols = ("conv_id", "segment", "whole")
    segments_df = (
        _with_segments(sanitized_df, sort_cols, turns_per_segment)
        .groupBy(*group_cols)
        .agg(sorted_turns.alias("turns"))
    )
    parts = F.flatten(
        F.transform(
            _merge_consecutive_turns(F.col("turns")),
            lambda block: _format_block_parts(block, template, trained_roles),
        )
    )
    formatted = F.array_join(
        F.transform("parts", lambda part: F.concat(part.lead, part.text, part.trail)),
        "",
    )
    return segments_df.withColumn("parts", parts).select(
        *group_cols,
        formatted.alias("formatted"),
        _compute_loss_spans(F.col("parts")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as an array of ``(role, text)`` structs."""

    def parse_block(block: Column) -> Column:
        role = template.unescape(
            F.substring_index(
                F.substring_index(block, template.body, 1), template.opening, -1
            )
        )
        texts = F.split(
            F.substring_index(block, template.body, -1), re.escape(template.between)
        )
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(template.closing)), ""),
            parse_block,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by the loss mask, concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
    )
    return F.array_join(F.transform(texts, template.unescape), "")


def _with_segments(
    df: DataFrame, sort_cols: Sequence[str], turns_per_segment: int
) -> DataFrame:
    """Add the ``segment`` and ``whole`` columns. Only long conversations need distributed row numbering."""
    long_ids_df = (
        df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_segment)
        .select("conv_id")
    )
    unsplit_cols = {"segment": F.lit(0).cast("bigint"), "whole": F.lit(True)}
    if long_ids_df.isEmpty():
        return df.withColumns(unsplit_cols)
    long_ids_df = materialize_as_parquet(long_ids_df)
    short_df = lookup(
        df, long_ids_df, "conv_id", "left_anti", match_null=True
    ).withColumns(unsplit_cols)
    numbered_df = with_row_number(
        lookup(df, long_ids_df, "conv_id", "left_semi", match_null=True),
        sort_cols,
        ["conv_id"],
    )
    split_cols = {
        "segment": F.expr(f"position div {turns_per_segment}"),
        "whole": F.lit(False),
    }
    return short_df.unionByName(numbered_df.withColumns(split_cols).drop("position"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` blocks."""

    def make_block(role: Column, texts: Column) -> Column:
        return F.array(F.struct(role.alias("role"), texts.alias("texts")))

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        previous_blocks = F.slice(blocks, 1, F.size(blocks) - 1)
        merged = F.concat(
            previous_blocks,
            make_block(turn.role, F.array_append(last_block.texts, turn.text)),
        )
        appended = F.concat(blocks, make_block(turn.role, F.array(turn.text)))
        return F.when(last_block.role == turn.role, merged).otherwise(appended)

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _format_block_parts(
    block: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Escape each message in a block and attach its leading and trailing control tokens."""
    header = F.concat(
        F.lit(template.opening), template.escape(block.role), F.lit(template.body)
    )
    return F.transform(
        block.texts,
        lambda text, index: F.struct(
            F.when(index == 0, header).otherwise(template.between).alias("lead"),
            template.escape(text).alias("text"),
            F.when(index == F.size(block.texts) - 1, template.closing)
            .otherwise("")
            .alias("trail"),
            block.role.isin(list(trained_roles)).alias("trained"),
        ),
    )


def _compute_loss_spans(parts: Column) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def add_part(acc: Column, part: Column) -> Column:
        start = acc["length"] + F.length(part.lead)
        end = start + F.length(part.text)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + F.length(part.trail),
            F.when(part.trained, updated_spans).otherwise(acc.spans),
        )

    return F.aggregate(
        parts,
        make_state(F.lit(0).cast("bigint"), F.array().cast(SPANS_TYPE)),
        add_part,
        lambda acc: acc.spans,
    )
