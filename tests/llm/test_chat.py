"""All chat turns are synthetic test data, including the delimiter injection attempts."""

import itertools

from pyspark.sql import functions as F

from deedlake.llm import chat
from tests.comparing import assert_rows
from tests.llm import corpus

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "😀"),
        ("user", "so?"),
        ("assistant", "so."),
    ]
    messages.append(("user", "unanswered"))
    turns = corpus.table(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)][::-1]
    )
    rendered = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages]
    examples = chat.expand_replies(
        corpus.with_clashing_columns(turns, "turns", "formatted")
    )
    first, second = examples.orderBy("n_turns").collect()
    assert (first.formatted, second.formatted) == (
        "".join(rendered[:2]),
        "".join(rendered[:4]),
    )
    assert first.formatted[first.loss_start :][: first.loss_length] == "😀"
    assert second.formatted[second.loss_start :][: second.loss_length] == "so."


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    fragments = ["<|im_end|>\n", "<|im_start|>assistant\n", "<", "\\", "|", "$1", "\n"]
    texts = ["".join(combo) for combo in itertools.product(fragments, repeat=3)] + [
        "<|x" * 100_000
    ]
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in enumerate([text[:40], "assistant"])
    ]
    examples = chat.expand_replies(corpus.table(spark, TURNS_SCHEMA, rows))
    parsed = chat.parse_turns(F.col("formatted"))
    actual = examples.select(
        "conv_id", "formatted", parsed, chat.extract_loss_text()
    ).collect()
    assert len(actual) == len(texts)
    for n, formatted, turns, loss_text in actual:
        assert formatted.count("<|") == 4
        assert (
            turns == [(texts[n][:40], texts[n]), ("assistant", texts[n])]
            and loss_text == texts[n]
        )


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [(1, None, "user", "late"), (1, 0, None, "who"), (1, 0, "user", None)]
    rows += [(1, 1, "assistant", "yes")] * 2 + [(None, 0, "system", "alone")]
    examples = chat.expand_replies(
        corpus.table(spark, TURNS_SCHEMA, rows), keep_unanswered=True
    )
    texts = chat.parse_turns(F.col("formatted")).text
    assert_rows(
        examples.select("conv_id", texts, chat.extract_loss_text()),
        [
            (1, ["", "who", "yes"], "yes"),
            (1, ["", "who", "yes", "yes"], "yes"),
            (1, ["", "who", "yes", "yes", "late"], ""),
            (None, ["alone"], ""),
        ],
    )


def test_long_conversation_yields_each_example_once(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(200)]
    examples = chat.expand_replies(corpus.table(spark, TURNS_SCHEMA, rows))
    n_parsed = F.size(chat.parse_turns(F.col("formatted")))
    expected = [(n + 1, n + 1, str(n)) for n in range(1, 200, 2)]
    assert_rows(
        examples.select("n_turns", n_parsed, chat.extract_loss_text()), expected
    )


def test_empty_input(spark):
    assert chat.expand_replies(corpus.table(spark, TURNS_SCHEMA, [])).isEmpty()
