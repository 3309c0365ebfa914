import hashlib
import random

import pytest

from edgeloom.llm.chat import ChatTemplate, format_conversations
from edgeloom.llm.chat_audit import audit_conversations, audit_in_streams
from tests.comparison import assert_same_rows, physical_plan
from tests.graphs import table
from tests.llm.corpora import EDGE_CASE_TEXTS, rank

# All conversations in this module are synthetic.
SCHEMA = "conv_id long, turn long, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|body|>", "<|more|>", "<|im_end|>", reserved=()
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "é🙂"),
        (1, 0, "user", "hi </s>"),
        (1, 2, "assistant", "a\\b"),
        (1, 1, "user", None),
    ]
    conflicting_df = table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS key", "3 AS row", "4 AS formatted"
    )
    result = format_conversations(conflicting_df)
    (row,) = result.collect()
    assert (
        row.formatted
        == r"<s>[INST]user[/INST]hi <\/s><sep></s><s>[INST]assistant[/INST]a\\b<sep>é🙂</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [r"a\\b", "é🙂"]
    assert not any(
        name in physical_plan(result) for name in ("Python", "Arrow", "Pandas")
    )


def concat_parts(parts):
    """Concatenate each conversation's parts and offset their loss spans into the combined text."""
    conversations = {}
    for part in sorted(parts, key=lambda part: part.part):
        text, spans = conversations.get(part.conv_id, ("", []))
        conversations[part.conv_id] = text + part.formatted, spans + [
            (len(text) + start, length) for start, length in part.loss_spans
        ]
    return conversations


@pytest.mark.parametrize(
    "template, rows_per_part, bytes_per_part",
    [
        (ChatTemplate(), 512, 8 << 20),
        (ChatTemplate(), 7, 200),
        (CUSTOM_TEMPLATE, 1, 8 << 20),
    ],
)
def test_conversations_round_trip_for_any_part_size(
    spark, template, rows_per_part, bytes_per_part
):
    rng = random.Random(16)
    fragments = [*template.controls, *"<>[]/\\|s\n", "INST", "im_end", "\\\\", "$0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, f"odd{template.body}\\"]
    rows = [
        (
            rng.choice([None, 0, 0, 0, index]),
            rng.choice([None, *range(5)]),
            rng.choice(roles),
            text,
        )
        for index, text in enumerate([*texts, "long " * 50_000])
    ]
    rows += [(0, 2, "assistant", "again")] * 513
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (rank(turn), role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )

    turns = table(spark, rows, SCHEMA)
    parts = format_conversations(
        turns, template, rows_per_part=rows_per_part, bytes_per_part=bytes_per_part
    )
    unsplit = concat_parts(
        format_conversations(
            turns, template, rows_per_part=10**6, bytes_per_part=10**12
        ).collect()
    )
    assert concat_parts(parts.collect()) == unsplit and parts.count() > len(unsplit)
    for audit in (audit_conversations, audit_in_streams):
        assert_same_rows(
            audit(parts, template),
            [(*row, len(unsplit[row[0]][0])) for row in expected],
        )
    assert "Arrow" not in physical_plan(audit_conversations(parts, template))
    turn_counts = [
        part.formatted.count(template.body) + part.formatted.count(template.joint)
        for part in parts.collect()
    ]
    assert max(turn_counts) <= rows_per_part and sum(turn_counts) == len(rows)


def test_long_turns_get_separate_parts_and_audit_raises_above_max_bytes(spark):
    turns = table(
        spark, [(7, turn, "user", "x" * 3_000_000) for turn in range(3)], SCHEMA
    )
    parts = format_conversations(turns, bytes_per_part=1 << 20)
    assert parts.count() == 3 and audit_conversations(parts).first().n_turns == 3
    with pytest.raises(Exception, match="Conversation 7 has over 5000000 bytes"):
        audit_conversations(parts, max_bytes=5_000_000).collect()


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(format_conversations(table(spark, [], SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [{"joint": "|"}, {"joint": "\\n"}, {"joint": "##"}, {"joint": "</s>"}]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
