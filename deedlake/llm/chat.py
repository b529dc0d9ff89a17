r"""Convert chat turns into prefix-target training examples.

Each assistant turn becomes one example, with all earlier turns as context and the loss computed
only on that reply. Turns are formatted as ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. Within the text,
``<|`` is escaped as ``<\|``, and already escaped sequences get an extra backslash. This prevents
special-token injection, leaves ordinary text unchanged and is reversible. Roles are URL-encoded.

Implemented entirely with Spark SQL expressions.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
_EXAMPLES_PER_BLOCK = 16


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def expand_replies(
    turns: DataFrame, *, reply_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, the ``formatted`` text, and the loss span as
    ``loss_start`` (zero-based) and ``loss_length``, both in code points. With ``keep_unanswered``,
    a conversation that does not end in a reply gets a final example with an empty span, so no
    turn is dropped.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and then text, and duplicate rows are kept as separate turns. Rows with a null id form
    one conversation. Other columns are ignored. Each conversation must fit in a single row, as
    must its last example.
    """
    sort_cols = ("turn", "role", "text")
    sort_keys = [
        key
        for name in sort_cols
        for key in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]

    def get_example_end(turn: Column, index: Column) -> Column:
        keep_as_last_turn = F.lit(keep_unanswered) & (index + 1 == F.size("turns"))
        return F.when((turn.role == reply_role) | keep_as_last_turn, index + 1)

    conversations = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("turns"))
        .select(
            "conv_id",
            F.transform("turns", lambda turn: _format_turn(turn, reply_role)).alias(
                "turns"
            ),
            F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
        )
    )
    return (
        _split_into_blocks(conversations)
        .select("conv_id", "turns", F.explode("ends").alias("n_turns"))
        .select(
            "conv_id",
            "n_turns",
            F.array_join(F.slice("turns", 1, F.col("n_turns")).written, "").alias(
                "formatted"
            ),
            F.element_at("turns", F.col("n_turns")).loss_length.alias("loss_length"),
        )
        .withColumn(
            "loss_start", F.length("formatted") - len(TURN_END) - F.col("loss_length")
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text() -> Column:
    """Return the unescaped text of an example's loss span."""
    return unescape(
        F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))
    )


def _format_turn(turn: Column, reply_role: str) -> Column:
    role = F.url_encode(F.coalesce(turn.role, F.lit("")))
    text = escape(F.coalesce(turn.text, F.lit("")))
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END)).alias(
            "written"
        ),
        F.when(turn.role == reply_role, F.length(text))
        .otherwise(0)
        .alias("loss_length"),
    )


def _split_into_blocks(conversations: DataFrame) -> DataFrame:
    """Split long conversations into blocks of examples and repartition them to reduce skew.

    Output size is quadratic in conversation length. The first block of each conversation stays in
    its partition, so most conversations are not shuffled again.
    """
    block_size = _EXAMPLES_PER_BLOCK
    block_starts = F.sequence(F.lit(block_size + 1), F.size("ends"), F.lit(block_size))
    extra_blocks = (
        conversations.withColumn(
            "start", F.explode(F.when(F.size("ends") > block_size, block_starts))
        )
        .withColumn("ends", F.slice("ends", F.col("start"), block_size))
        .withColumn("turns", F.slice("turns", 1, F.array_max("ends")))
        .repartition("conv_id", "start")
    )
    return conversations.withColumn("ends", F.slice("ends", 1, block_size)).union(
        extra_blocks.drop("start")
    )
