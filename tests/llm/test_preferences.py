"""Tests for preference pair formatting, against a plain Python reference. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest

from isohyet.llm.preferences import ChatTemplate, format_preferences, format_sides
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.builders import LONG_TEXT, table, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("spark")

SHORT_TEMPLATE = ChatTemplate(
    begin="[", after_role=":", end="]", after_end=" ", trained_role="bot"
)


def make_turns_df(rows=()):
    return with_conflicting_columns(
        table(rows, "conv_id long, turn long, role string, text string")
    )


def make_conversations_df(*chats):
    return make_turns_df(
        (conv_id, turn_index, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    )


def extract_span_texts(text: str, spans: list[dict]) -> list[str]:
    return [text[span["start"] : span["end"]] for span in spans]


def test_shared_turns_are_rendered_once_and_loss_mask_covers_only_answers():
    chosen_df = make_conversations_df(
        [
            ("user", "Hi"),
            ("assistant", "Olá 😀"),
            ("user", "More"),
            ("assistant", "Yes"),
        ]
    )
    (pair,) = format_preferences(
        chosen_df, make_conversations_df([("user", "Hi"), ("assistant", "No")])
    ).collect()
    assert (pair.prompt, pair.prompt_turns, pair.status) == (
        "<|im_start|>user\nHi<|im_end|>\n",
        1,
        "ok",
    )
    assert pair.rejected == "<|im_start|>assistant\nNo<|im_end|>\n"
    assert extract_span_texts(pair.chosen, pair.chosen_mask) == [
        "Olá 😀<|im_end|>",
        "Yes<|im_end|>",
    ]


@pytest.mark.parametrize("turns_per_row", [3, 256])
def test_parts_concatenate_to_full_prompt_and_completions(turns_per_row):
    def make_random_chat():
        return [
            (rng.choice(["user", "bot"]), rng.choice(["a", "é\n"]))
            for _ in range(rng.randrange(1, 7))
        ]

    def render_chat(chat):
        return "".join(f"[{role}:{text}] " for role, text in chat)

    rng = random.Random(1)
    pairs = [
        (prefix + make_random_chat() + suffix, prefix + make_random_chat() + suffix)
        for prefix, suffix in (
            (make_random_chat(), make_random_chat()) for _ in range(80)
        )
    ]
    formatted_df = format_preferences(
        *(make_conversations_df(*side) for side in zip(*pairs)),
        SHORT_TEMPLATE,
        turns_per_row,
    )
    rows = formatted_df.orderBy("part").collect()
    for conv_id, sides in enumerate(pairs):
        parts, shared_turns = [
            row for row in rows if row.conv_id == conv_id
        ], commonprefix(sides)
        assert "".join(part.prompt for part in parts) == render_chat(shared_turns)
        for name, side in zip(("chosen", "rejected"), sides):
            answers = [
                answer
                for part in parts
                for answer in extract_span_texts(part[name], part[f"{name}_mask"])
            ]
            assert "".join(part[name] for part in parts) == render_chat(
                side[len(shared_turns) :]
            )
            assert answers == [
                f"{text}]" for role, text in side[len(shared_turns) :] if role == "bot"
            ]


def test_aligns_turns_by_position_regardless_of_numbering():
    chosen_df = make_turns_df(
        [(1, 0, "user", "a"), (1, 1000, "bot", "b"), (1, 2000, "bot", "c")]
    )
    rejected_df = make_turns_df(
        [(1, 5000, "user", "a"), (1, 5001, "bot", "b"), (1, 5002, "bot", "d")]
    )
    formatted_df = format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE).select(
        "prompt", "chosen", "rejected", "status"
    )
    assert to_tuples(formatted_df) == [
        ("[user:a] [bot:b] ", "[bot:c] ", "[bot:d] ", "ok")
    ]


def test_skewed_turn_key_is_split_into_parts_with_same_status():
    skewed_turns = [(None, None, "user", f"{i:03d}") for i in range(100)]
    sides = (
        make_turns_df(
            [
                *skewed_turns,
                *skewed_turns,
                (None, 0, "bot", answer),
                (1, 0, "user", "a"),
            ]
        )
        for answer in "xy"
    )
    formatted_df = format_preferences(*sides, SHORT_TEMPLATE, turns_per_row=30).select(
        "conv_id", "part", "prompt_turns", "status"
    )
    expected_parts = [
        (None, part, count, "ok") for part, count in enumerate([30, 30, 30, 10])
    ]
    assert_same_rows(formatted_df, [*expected_parts, (1, 0, 1, "identical")])


def test_format_sides_treats_unassigned_turns_as_shared():
    rows = [(1, 0, "system", "s", None), (1, 1, "user", "a", "prompt")]
    rows += [(1, 2, "bot", "b", "chosen"), (1, 2, "bot", "c", "rejected")]
    formatted_df = format_sides(
        table(rows, "conv_id long, turn long, role string, text string, side string"),
        SHORT_TEMPLATE,
    )
    (pair,) = formatted_df.collect()
    assert (pair.prompt, pair.chosen, pair.rejected) == (
        "[system:s] [user:a] ",
        "[bot:b] ",
        "[bot:c] ",
    )


def test_handles_edge_case_rows_and_flags_invalid_pairs():
    shared_turns = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (1, 0, "bot", "x"),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (None, 1, "bot", LONG_TEXT),
        (2, 0, "bot", "alone"),
        (3, 0, "bot", "] [user:"),
    ]
    rejected = [*shared_turns, (None, 7, "bot", None), (3, 0, "bot", "y")]
    formatted_df = format_preferences(
        make_turns_df(chosen), make_turns_df(rejected), SHORT_TEMPLATE
    )
    assert_same_rows(
        formatted_df.select("conv_id", "prompt", "chosen", "rejected", "status"),
        [
            (
                None,
                "[unknown:] [user:a] [user:b] ",
                f"[bot:{LONG_TEXT}] ",
                "[bot:] ",
                "ok",
            ),
            (1, "[bot:x] ", "", "", "identical"),
            (2, "", "[bot:alone] ", "", "no_answer"),
            (3, "", "[bot:] [user:] ", "[bot:y] ", "forged_marker"),
        ],
    )


def test_handles_empty_input():
    assert to_tuples(format_preferences(make_turns_df(), make_turns_df())) == []
