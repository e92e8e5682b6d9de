"""Tests for preference pair formatting. All conversations are synthetic."""

import os
from itertools import compress
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from morrowatt.llm.preferences import ChatTemplate, format_preferences
from morrowatt.llm.tokens import DEFAULT_VOCABULARY
from tests.builders import create_df
from tests.llm.samples import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("[%s]", ".", "|")
OPENING_TURNS = [
    ("system", "Be brief"),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2+2?"),
]


@pytest.fixture(scope="module")
def decode():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    ).decode


def make_turn_records(conv_id, turns):
    return [
        (conv_id, turn_index, role, text)
        for turn_index, (role, text) in enumerate(turns)
    ]


def formatted(spark, chosen, rejected, template=MINIMAL_TEMPLATE, **options):
    dfs = (
        with_conflicting_columns(create_df(spark, reversed(turns), TURNS_SCHEMA))
        for turns in (chosen, rejected)
    )
    return sorted(format_preferences(*dfs, template, **options).collect())


def test_common_prefix_is_prompt_and_loss_mask_covers_only_assistant_turns(
    spark, decode
):
    chosen = make_turn_records(
        1,
        [
            *OPENING_TURNS,
            ("assistant", "4"),
            ("user", "[assistant]Sure?"),
            ("assistant", "Yes"),
        ],
    )
    rejected = make_turn_records(
        1, [*OPENING_TURNS, ("assistant", "5"), ("user", "[assistant]Sure?")]
    )
    (pair,) = formatted(spark, chosen, rejected)
    assert (pair.prompt_turns, pair.prompt) == (
        4,
        "[system]Be brief.|[user]Hi.|[assistant]Hello.|[user]2+2?.|",
    )
    assert (
        pair.chosen
        == decode(pair.chosen_ids)
        == "[assistant]4.|[user][assistant]Sure?.|[assistant]Yes.|"
    )
    assert (
        pair.rejected
        == decode(pair.rejected_ids)
        == "[assistant]5.|[user][assistant]Sure?.|"
    )
    assert decode(pair.prompt_ids) == pair.prompt
    assert decode(list(compress(pair.chosen_ids, pair.chosen_mask))) == "4.Yes."
    assert decode(list(compress(pair.rejected_ids, pair.rejected_mask))) == "5."
    assert len(pair.chosen_mask) == len(pair.chosen_ids) and len(
        pair.rejected_mask
    ) == len(pair.rejected_ids)


def test_handles_identical_shorter_missing_and_unrelated_conversations(spark):
    user_turn = ("user", "Hi")
    assistant_turn = ("assistant", "Hi")
    chosen = [
        *make_turn_records(1, [user_turn]),
        *make_turn_records(2, [user_turn]),
        *make_turn_records(3, [user_turn]),
        *make_turn_records(4, [user_turn, assistant_turn]),
    ]
    rejected = [
        *make_turn_records(1, [user_turn]),
        *make_turn_records(2, [user_turn, assistant_turn]),
        *make_turn_records(4, [assistant_turn, assistant_turn]),
        *make_turn_records(5, [user_turn]),
    ]
    assert [
        (pair.prompt, pair.chosen, pair.rejected)
        for pair in formatted(spark, chosen, rejected)
    ] == [
        ("[user]Hi.|", "", ""),
        ("[user]Hi.|", "", "[assistant]Hi.|"),
        ("", "[user]Hi.|", ""),
        ("", "[user]Hi.|[assistant]Hi.|", "[assistant]Hi.|[assistant]Hi.|"),
        ("", "", "[user]Hi.|"),
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (1, 0, None, "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, None, "system", "s"),
    ]
    (pair,) = formatted(spark, [*turns, *turns, (None, 0, "user", "no id")], turns)
    assert (pair.prompt, pair.chosen_ids, pair.rejected_mask) == (
        "[system]s.|[user]a.|[user]b.|[assistant].|",
        [],
        [],
    )
    assert formatted(spark, [], []) == []


def test_long_conversation_is_split_across_rows(spark):
    turns = [
        (("user", "assistant")[i % 2], generate_text(i, 20_000 if i == 3 else 5))
        for i in range(40)
    ]
    chosen = make_turn_records(1, turns)
    rejected = make_turn_records(1, [*turns[:13], ("assistant", "no"), *turns[14:30]])
    (unsplit,), chunks = formatted(spark, chosen, rejected), formatted(
        spark, chosen, rejected, turns_per_row=8
    )
    assert [chunk.prompt_turns for chunk in chunks] == [8, 5, 0, 0, 0]
    for column in range(3, len(unsplit)):
        assert [value for chunk in chunks for value in chunk[column]] == list(
            unsplit[column]
        )


def test_default_template_renders_chatml(spark):
    (pair,) = formatted(
        spark, make_turn_records(1, [("user", "100%s")]), [], ChatTemplate()
    )
    assert pair.chosen == "<|im_start|>user\n100%s<|im_end|>\n"
