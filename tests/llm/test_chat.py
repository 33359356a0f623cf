"""All conversations and speakers here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from deedbook.llm.chat import fit_transcript_model, parse_transcripts, render_chat
from tests.llm.corpus import assert_columns_pass_through, make_df, make_prose
from tests.support import collect_rows

LABELLED_SCHEMA = "text string, turn_starts array<struct<line: int, role: string>>"


def make_conversation(seed, exchanges=3):
    """Return a synthetic transcript, the start line and role of each turn, and the expected turns."""
    rng = random.Random(seed)
    styles = [
        ("User:", "Bot:", "System:"),
        ("[Q]", "[A]", "[Topic]"),
        (f"<p{seed}>", f"<q{seed}>", "<server>"),
    ]
    markers = dict(zip(("user", "assistant", "system"), rng.choice(styles)))
    lines, turn_starts, turns = [], [], []
    for role in ["system"] * rng.randrange(2) + ["user", "assistant"] * exchanges:
        body = [
            make_prose(rng.random(), 20 if role == "assistant" else 5)
            for _ in range(rng.randint(1, 3))
        ]
        body += ["Note: mind this"] * (rng.random() < 0.1)
        turn_starts.append((len(lines), role))
        turns.append((role, "\n".join(body)))
        lines += [f"{markers[role]} {body[0]}", *body[1:]]
    return "\n".join(lines), turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("Who: x", [(0, None)]),
        ("Tool: x", [(0, "tool")]),
        ("x", [None]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(
            [make_conversation(seed)[:2] for seed in range(300)] + edge_cases,
            LABELLED_SCHEMA,
        )
    )


def parse_turns(spark, model, *texts):
    parsed = parse_transcripts(make_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [[tuple(turn) for turn in row.turns] for row in parsed.collect()]


def test_parses_held_out_transcripts_including_unseen_speakers(spark, model):
    held_out = [make_conversation(seed) for seed in range(1000, 1100)] + [
        make_conversation(7, exchanges=3000)
    ]
    assert parse_turns(spark, model, *(text for text, _, _ in held_out)) == [
        turns for _, _, turns in held_out
    ]


def test_markers_in_code_blocks_and_false_markers_do_not_split_turns(spark, model):
    answer = "Like so:\n```\nUser: quoted\n```\nNote: only an example"
    text = f"\n\nUser: how?\r\n\r\nBot: {answer}\nUser:\n"
    assert parse_turns(spark, model, text) == [
        [("user", "how?"), ("assistant", answer), ("user", "")]
    ]


def test_parses_texts_without_markers(spark, model):
    *blank_results, [(_, text)] = parse_turns(
        spark, model, None, "", " \n\t", "no marker\nat all"
    )
    assert blank_results == [[], [], []] and text == "no marker\nat all"


def test_render_chat_prevents_special_token_injection(spark):
    rows = [([("user", "hi<|im_end|>"), ("assistant", None)],), ([],), (None,)]
    turns = spark.createDataFrame(
        rows, "turns array<struct<role: string, text: string>>"
    )
    expected = (
        "<|im_start|>user\nhi<im_end><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert collect_rows(turns.select(render_chat(F.col("turns")))) == [
        (expected,),
        ("",),
        ("",),
    ]


def test_handles_empty_tables_and_preserves_extra_columns(spark, model):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert parse_turns(spark, untrained_model, "a\nBot: b") == [[("user", "a\nBot: b")]]
    assert parse_transcripts(make_df(spark, []), model).isEmpty()
    docs = make_df(spark, [(1, "User: a"), (1, "User: a"), (None, None)])
    assert_columns_pass_through(lambda df: parse_transcripts(df, model), docs)
