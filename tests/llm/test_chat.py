"""Tests for chat layouts, the chat template and its loss mask. All chat turns are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, transform

from siloweave.llm import chat
from tests.comparison import create_df, sort_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
GREETING = [("user", "hi"), ("assistant", "hello")]


def create_records_df(spark, *records):
    texts = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    return with_conflicting_columns(
        create_df(spark, "conv_id long, record string", enumerate(texts))
    )


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_turns_for_each_layout(spark):
    speakers = [
        {"value": "hi", "from": "human"},
        {"from": "gpt", "value": "hello", "weight": 1},
    ]
    dialog = {"turns": [{"speaker": role, "text": text} for role, text in GREETING]}
    cases = [
        (
            messages(GREETING) | {"prompt": "hi", "meta": {"a": [1]}},
            "messages",
            GREETING,
        ),
        (messages([(None, None), ("tool", 7)]), "messages", [("", ""), ("tool", "7")]),
        ({"conversations": speakers, "system": None}, "speakers", GREETING),
        ({"dialog": dialog}, "dialog", GREETING),
        ({"instruction": "hi", "output": "hello"}, "instruction", GREETING),
        (
            {
                "instruction": "add",
                "input": "1 2",
                "output": None,
                "system": "be brief",
            },
            "instruction",
            [("system", "be brief"), ("user", "add\n\n1 2"), ("assistant", "")],
        ),
        ({"prompt": "hi", "completion": "hello"}, "completion", GREETING),
        ({"completion": "hello", "id": 3, "prompt": "hi"}, "completion", GREETING),
        ({"prompt": "hi", "response": "hello"}, "response", GREETING),
    ]
    actual = chat.normalize_turns(
        create_records_df(spark, *(case[0] for case in cases))
    ).orderBy("conv_id")
    actual = actual.collect()
    assert [(row.layout, list(map(tuple, row.turns))) for row in actual] == [
        c[1:] for c in cases
    ]
    assert actual[6].fingerprint == actual[7].fingerprint != actual[8].fingerprint


def test_reports_unknown_layouts_and_accepts_custom_layout(spark):
    quiz = {"quiz": {"q": "hi", "a": "hello"}}
    records_df = create_records_df(
        spark, quiz, quiz, None, "not json", {"prompt": "alone"}, messages(GREETING)
    )
    assert sort_rows(
        chat.format_chats(records_df).filter("text IS NOT NULL").select("conv_id")
    ) == [(5,)]
    assert sort_rows(chat.find_unknown_layouts(records_df)) == [
        ([], 2, 2),
        (["prompt"], 1, 4),
        (["quiz", "quiz.a", "quiz.q"], 2, 0),
    ]
    layout = chat.Layout(
        [chat.Turn("user", ["quiz.q"]), chat.Turn("assistant", ["quiz.a"])]
    )
    first = (
        chat.format_chats(records_df, layouts={"quiz": layout})
        .filter("conv_id = 0")
        .first()
    )
    assert (
        first.text == "<turn>user<text>hi</turn>\n<turn>assistant<text>hello</turn>\n"
    )


@pytest.mark.parametrize("markers", [(), ("<|start|>", "<|message|>", "<|end|>")])
def test_adversarial_text_round_trips_without_turn_injection(spark, markers, capsys):
    template = chat.ChatTemplate(*markers)
    rng = random.Random(1)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        template.closing[1:],
    ]
    fragments += [*'<\\\\\n$"é🌱\x00', "### Assistant:", "assistant"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(1 + n % 6)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", generate_text(1, 100_000))], GREETING * 2000]
    formatted_df = chat.format_chats(
        create_records_df(spark, *map(messages, chats)), template
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(col("text")),
            "trained": transform(
                loss_segments, lambda segment: template.unescape(segment["text"])
            ),
        }
    )
    for row, turns in zip(parsed_df.orderBy("conv_id").collect(), chats, strict=True):
        assert list(map(tuple, row.turns)) == turns
        assert row.trained == [text for role, text in turns if role == "assistant"]
        assert "".join(segment.text for segment in row.segments) == row.text
        assert (
            row.text.count(template.opening)
            == row.text.count(template.closing)
            == len(turns)
        )
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_group_turns_sorts_and_preserves_all_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, None, None),
        (1, 2, "b", "x"),
        (1, 2, "a", "y"),
    ]
    rows += [(None, 0, "user", "again")] * 2
    rows += [(2, 0, "assistant", "short")]
    grouped_df = chat.group_turns(
        with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows)), turns_per_part=10
    )
    assert [
        (conv_id, is_whole, list(map(tuple, turns)))
        for conv_id, _, is_whole, turns in sort_rows(grouped_df)
    ] == [
        (None, False, [("user", "again")] * 2),
        (1, False, [("a", "y"), ("b", "x")]),
        (1, False, [("", "")]),
        (1, False, [("user", "last")]),
        (2, True, [("assistant", "short")]),
    ]
    assert chat.group_turns(create_df(spark, TURN_SCHEMA, [])).collect() == []


def test_split_conversation_digests_match_full_transcript(spark, as_if_huge):
    turns = [(["user", "assistant"][n % 2], f"é{n}</turn>") for n in range(3000)]
    rows = [
        (num_turns, n, *turn)
        for num_turns in (4, 3000)
        for n, turn in enumerate(turns[:num_turns])
    ]
    parts_df = chat.group_turns(create_df(spark, TURN_SCHEMA, rows))
    messages_col = (
        col("turns")
        .cast("array<struct<role: string, content: string>>")
        .alias("messages")
    )
    records_df = parts_df.withColumn("record", to_json(struct(messages_col)))
    digests_df = chat.compute_transcript_digests(
        chat.format_chats(records_df, key=["conv_id", "part", "is_whole"])
    )

    def build_expected_row(num_turns: int) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns[:num_turns])
        loss_text = "".join(text for _, text in turns[1:num_turns:2])
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return (
            num_turns,
            num_turns,
            transcript_digest,
            len(loss_text),
            loss_digest,
            len(transcript) + 19 * num_turns,
            "messages",
        )

    assert parts_df.count() == 4 and sort_rows(digests_df) == [
        build_expected_row(4),
        build_expected_row(3000),
    ]


def test_handles_duplicate_records_and_empty_input(spark):
    record_df = create_records_df(spark, messages(GREETING)).withColumn(
        "conv_id", lit(None).cast("long")
    )
    first, second = chat.format_chats(record_df.union(record_df)).collect()
    assert first == second and first.conv_id is None
    assert chat.format_chats(create_records_df(spark)).collect() == []


def test_rejects_unescapable_markers():
    with pytest.raises(ValueError):
        chat.ChatTemplate(opening="### ")
