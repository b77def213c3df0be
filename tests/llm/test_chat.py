"""Round-trip tests for chat formatting. All turns defined here are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, tuples_to_df
from tillmark.llm.chat import ChatTemplate, format_conversations
from tillmark.llm.queries.digests import chat_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = set()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.add((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    return digests


def test_merges_consecutive_turns_with_same_role(spark):
    turns = ["system:Be brief", "user:Hi", "user:a[0] </s>"]
    turns += ["assistant:é", "assistant:Bye", "tool:4"]
    rows = [(1, i, *turn.split(":")) for i, turn in enumerate(turns)]
    [row] = format_conversations(
        tuples_to_df(spark, rows[::-1], TURNS_SCHEMA)
    ).collect()
    assert row.formatted == (
        r"<s>[SYSTEM]Be brief[/SYSTEM][INST]Hi[MORE]a[0] <\/s>[/INST]"
        "[REPLY]é[MORE]Bye</s>[ROLE]tool[TURN]4[/TURN]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é", "Bye"]


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_folder):
    rows = read_sample_rows(
        sample_folder, "conversations", "conv_id", "turn", "role", "text"
    )
    formatted_df = format_conversations(
        spark.read.parquet(f"{sample_folder}/conversations.parquet")
    )
    assert get_physical_plan(formatted_df).count("Exchange") == 1
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(chat_digests(formatted_df))
    )
    assert set(
        collect_sorted_rows(chat_digests(formatted_df), *DIGEST_COLUMNS)
    ) == expected_digests(rows)


def test_adversarial_texts_roles_nulls_and_ties_round_trip(spark):
    rng = random.Random(0)
    markers = ChatTemplate().markers
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "[",
        "\\",
        "\n",
        "$1",
        "😀",
        " ",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system", None, "", "[TURN]", "a\n</s>"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in [*(generate_fuzz_text() for _ in range(600)), None, None]
    ]
    rows += rows[:20]
    turns_df = with_conflicting_columns(
        tuples_to_df(spark, rows, TURNS_SCHEMA), "segment", "formatted", "turns"
    )
    digests_df = chat_digests(format_conversations(turns_df))
    assert set(collect_sorted_rows(digests_df, *DIGEST_COLUMNS)) == expected_digests(
        rows
    )


def test_splits_oversized_conversation_at_turn_boundaries(spark, either_size):
    rows = [
        (7, n // 2, ("user", "assistant")[n % 3 > 0], f"turn {n}") for n in range(3000)
    ]
    rows += [
        (8, 0, "assistant", "long " * 100_000),
        (8, 1, "user", "ok"),
        (9, 0, "user", "short"),
    ]
    turns_df = tuples_to_df(spark, rows, TURNS_SCHEMA).repartition(3)
    formatted_df = format_conversations(turns_df, segment_bytes=20_000)
    lengths = [
        len(row.formatted) for row in formatted_df.where("conv_id = 7").collect()
    ]
    assert len(lengths) > 30 and max(lengths) < 2_000
    assert set(
        collect_sorted_rows(chat_digests(formatted_df), *DIGEST_COLUMNS)
    ) == expected_digests(rows)


@pytest.mark.parametrize("change", [{"begin": "### "}, {"next_turn": "[INST]"}])
def test_rejects_ambiguous_template_markers(change):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(**change)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(tuples_to_df(spark, [], TURNS_SCHEMA)).count() == 0
