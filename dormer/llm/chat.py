"""Build training examples from group conversations, one per participant's perspective.

The selected participant takes the assistant role and everyone else becomes a named user. Only the
assistant's messages contribute to the loss:

    <|im_start|>user name=ana
    Shall we?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.llm.buffers import build_list_array, get_list_offsets
from dormer.llm.byte_bpe import TOKEN_IDS_TYPE, ByteBpe
from dormer.llm.parts import collect_in_parts
from dormer.llm.tasks import (
    apply_arrow_udf,
    build_struct_array,
    sanitize_text_column,
    expand_struct,
)
from dormer.operators.lookup import lookup
from dormer.sources.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_MASKED_TOKENS_TYPE = pa.struct(
    {"token_ids": TOKEN_IDS_TYPE, "loss_mask": pa.list_(pa.bool_())}
)


def rotate_perspectives(
    turns: DataFrame,
    *,
    speaker: str = "role",
    narrators: Sequence[str] = ("system",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render the turns (conv_id, turn, text and a `speaker` column) once for each participant.

    Returns conv_id, part, perspective, n_turns, text and `loss_spans`: the zero-based, half-open
    code point range of each of the participant's messages, including its end marker. Conversations
    longer than `turns_per_part` are split into parts, each rendered for every participant in the
    conversation, so no turn is dropped and no task has to hold an entire long conversation.

    `narrators` are rendered as system messages and get no perspective; a conversation with only
    narrators produces no rows. Turns are ordered by turn number (nulls last), speaker and text, and
    duplicates are preserved. A null speaker becomes 'unknown', a null text becomes empty, and turns
    with a null conv_id form one conversation. '<|' is escaped as '< |' to prevent special token
    injection. Other columns are ignored.
    """
    speaker_name = F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER))
    turns = turns.select(
        "conv_id",
        "turn",
        speaker_name.alias("speaker"),
        sanitize_text_column("text").alias("text"),
    )
    parts_df = collect_in_parts(
        turns, "conv_id", ["turn", "speaker", "text"], turns_per_part
    )

    # A single-part conversation already contains all its participants; only longer ones need a join.
    participants_df = materialize(
        _get_long_conversation_participants(turns, narrators, turns_per_part)
    )
    joined_df = lookup(
        parts_df, participants_df, ["conv_id"], null_safe=True, profile=turns
    )
    part_speakers = F.array_except(
        "members.speaker", F.lit(list(narrators)).cast("array<string>")
    )
    perspectives = F.when(F.isnull("participant"), part_speakers).otherwise(
        F.array("participant")
    )
    exploded_df = joined_df.withColumn("perspective", F.explode(perspectives))
    messages = F.transform("members", lambda turn: _format_message(turn, narrators))
    return exploded_df.withColumn("messages", messages).select(
        "conv_id",
        "part",
        "perspective",
        F.size("messages").alias("n_turns"),
        F.expr(
            r"array_join(transform(messages, m -> m.header || m.body || '\n'), '') AS text"
        ),
        _compute_loss_spans(F.col("messages")).alias("loss_spans"),
    )


def with_token_masks(dialogues: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add `token_ids` and a `loss_mask` marking the tokens that contribute to the loss.

    Each span is encoded separately so that no token crosses a span boundary.
    """
    encode = partial(_tokenize_with_loss_mask, tokenizer=tokenizer)
    return expand_struct(
        dialogues,
        apply_arrow_udf(F.struct("text", "loss_spans"), encode, _MASKED_TOKENS_TYPE),
    )


def _get_long_conversation_participants(
    turns: DataFrame, narrators: Sequence[str], max_turns: int
) -> DataFrame:
    """Return one row per conv_id and `participant` for conversations longer than `max_turns`."""
    counts_df = turns.groupBy("conv_id", F.col("speaker").alias("participant")).count()
    totals_df = counts_df.selectExpr(
        "*", "sum(count) OVER (PARTITION BY conv_id) AS turns"
    )
    is_long_conv_participant = (F.col("turns") > max_turns) & ~F.col(
        "participant"
    ).isin(*narrators)
    return totals_df.filter(is_long_conv_participant).select("conv_id", "participant")


def _format_message(turn: Column, narrators: Sequence[str]) -> Column:
    is_assistant = turn["speaker"] == F.col("perspective")
    name = F.regexp_replace(turn["speaker"], r"[\s<|>]", "_")
    role = F.when(is_assistant, "assistant").when(
        turn["speaker"].isin(*narrators), "system"
    )
    role = role.otherwise(F.concat(F.lit("user name="), name))
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
        F.concat(F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit(END)).alias(
            "body"
        ),
        is_assistant.alias("own"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def build_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc["position"] + F.length(message["header"])
        end = start + F.length(message["body"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return build_state(
            end + 1, F.when(message["own"], updated_spans).otherwise(acc["spans"])
        )

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(messages, build_state(F.lit(0), empty_spans), update_state)[
        "spans"
    ]


def _tokenize_with_loss_mask(
    dialogues: pa.StructArray, tokenizer: ByteBpe
) -> pa.StructArray:
    segments = []
    segment_loss_mask = []
    segment_offsets = [0]
    for dialogue in dialogues.to_pylist():
        text, spans = dialogue["text"], dialogue["loss_spans"]
        boundaries = [
            0,
            *(boundary for span in spans for boundary in span.values()),
            len(text),
        ]
        segments += [text[start:end] for start, end in pairwise(boundaries)]
        segment_loss_mask += [False, True] * len(spans) + [False]
        segment_offsets.append(len(segments))
    token_ids = tokenizer.encode(pa.array(segments, pa.large_string()))
    offsets = get_list_offsets(token_ids)
    columns = token_ids.flatten(), np.repeat(segment_loss_mask, np.diff(offsets))
    return build_struct_array(
        _MASKED_TOKENS_TYPE,
        *(build_list_array(c, offsets[segment_offsets]) for c in columns),
    )
