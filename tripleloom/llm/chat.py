r"""Convert conversations into training examples, one per reply, using only built-in functions.

An example is the conversation up to and including an assistant turn. Only that turn's text is
trainable. The chat template is

    <s><|user|>\nHello</s>\n<|assistant|>\nHi</s>\n

Roles and texts are escaped by doubling backslashes and inserting one after the first character of
any control string. This prevents text from injecting a turn, and `unescape` reverses it exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tripleloom.operators.ordering import position_in_group
from tripleloom.operators.skew import salted_join
from tripleloom.sources.scratch import Staged, stage

ASSISTANT = "assistant"
_BEGIN = "<s>"
_ROLE_OPENS = "<|"
_ROLE_ENDS = "|>\n"
_TURN_ENDS = "</s>\n"
# Delimiters used by this template and by other common chat templates.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "<|",
    "|>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        ),
    ]
)
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def escape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def build_prefix_examples(
    conversations: DataFrame, turns_per_part: int = 1000
) -> DataFrame:
    """Build training examples from (conv_id, turn, role, text) rows.

    The output columns are conv_id, example, part, text, loss_start, loss_end and is_whole.

    `example` is the zero-based index of the example's last turn. The trainable span of `text` is
    [`loss_start`, `loss_end`), in code points. A conversation that does not end with a reply gets a
    final example with nothing trainable, so the `is_whole` example always contains every turn.

    An example is one row unless it has more than `turns_per_part` turns. It is then split into
    parts, to be concatenated in order, so that no task or row has to hold a very long conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null `conv_id` are dropped.
    Other columns are ignored, and empty input produces no examples.
    """
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = Staged(
        turn_counts.filter(col("count") > turns_per_part).drop("count"), n=count("*")
    )
    single_part_columns = {"part": lit(0).cast("long"), "is_last_part": lit(True)}
    if not long_conv_ids.measured["n"]:
        return _build_final_parts(
            _render_parts(turns.withColumns(single_part_columns)), turns_per_part
        )

    single_part_turns = salted_join(
        turns, long_conv_ids.rows, "conv_id", "left_anti"
    ).withColumns(single_part_columns)
    multipart_turns = salted_join(turns, long_conv_ids.rows, "conv_id", "left_semi")
    return _build_final_parts(
        _render_parts(single_part_turns), turns_per_part
    ).unionByName(_build_multipart_examples(multipart_turns, turns_per_part))


def parse_turns(example: Column) -> Column:
    """Parse an example's full text into an array of (role, text) structs."""
    rendered_turns = split(substr(example, lit(len(_BEGIN) + 1)), _TURN_ENDS, -1)

    def parse_turn(turn: Column) -> Column:
        fields = split(
            substr(turn, lit(len(_ROLE_OPENS) + 1)), re.escape(_ROLE_ENDS), 2
        )
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(F.filter(rendered_turns, lambda turn: turn != ""), parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped trainable span of a row from `build_prefix_examples`."""
    return unescape(expr("substr(text, loss_start + 1, loss_end - loss_start)"))


def _build_multipart_examples(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Build examples for long conversations: each final part plus a copy of every earlier part."""
    indexed_turns = position_in_group(
        turns, ["conv_id"], _TURN_SORT_COLUMNS
    ).withColumns(
        {
            "part": expr(f"position div {turns_per_part}"),
            "is_last_part": expr(
                f"position div {turns_per_part} = (group_size - 1) div {turns_per_part}"
            ),
        }
    )
    parts = stage(_render_parts(indexed_turns))
    final_parts = _build_final_parts(parts, turns_per_part)
    context_keys = final_parts.filter("part > 0").selectExpr(
        "conv_id", "example", "is_whole", "explode(sequence(0L, part - 1)) AS part"
    )
    part_texts = parts.select("conv_id", "part", _joined(col("marked")).alias("text"))
    context_parts = salted_join(stage(context_keys), part_texts, ["conv_id", "part"])
    return final_parts.unionByName(
        context_parts.withColumns({"loss_start": lit(0), "loss_end": lit(0)})
    )


def _render_parts(turns: DataFrame) -> DataFrame:
    """Return one row per conversation part, with its template-rendered turns in `marked`."""

    def render_turn(turn: Column) -> Column:
        role = escape(turn["role"])
        text = escape(turn["text"])
        return concat(lit(_ROLE_OPENS), role, lit(_ROLE_ENDS), text, lit(_TURN_ENDS))

    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    return turns.groupBy("conv_id", "part", "is_last_part").agg(
        transform(sorted_turns, render_turn).alias("marked")
    )


def _build_final_parts(parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Build the final part of each example, with its loss offsets."""
    reply_prefix = f"{_ROLE_OPENS}{ASSISTANT}{_ROLE_ENDS}"
    is_reply = col("last_turn").startswith(reply_prefix)
    is_whole = expr("is_last_part AND place = size(marked) - 1")
    loss_end = length("text") - len(_TURN_ENDS)
    loss_start = length("text") - length("last_turn") + len(reply_prefix)
    return (
        parts.select("*", posexplode("marked").alias("place", "last_turn"))
        .filter(is_reply | is_whole)
        .withColumn("text", _joined(expr("slice(marked, 1, place + 1)")))
        .select(
            "conv_id",
            (col("part") * turns_per_part + col("place")).alias("example"),
            "part",
            "text",
            when(is_reply, loss_start).otherwise(0).alias("loss_start"),
            when(is_reply, loss_end).otherwise(0).alias("loss_end"),
            is_whole.alias("is_whole"),
        )
    )


def _joined(rendered_turns: Column) -> Column:
    return concat_ws("", when(col("part") == 0, _BEGIN), rendered_turns)
