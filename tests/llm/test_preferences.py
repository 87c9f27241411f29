"""Test preference pair formatting against a turn-by-turn reference rendering, using synthetic conversations."""

import random
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from stowline.llm.preferences import ChatTemplate, format_preferences
from tests.support import get_final_plan, frame

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def run_format_preferences(spark, chosen, rejected, **options):
    conflicting_columns = {
        name: lit("theirs") for name in ("part", "side", "chosen", "prompt")
    }
    input_dfs = (
        frame(spark, rows, TURN_SCHEMA).withColumns(conflicting_columns)
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, **options)


def get_conversation_turns(rows, conv_id):
    distinct_turns = {
        (-99 if n is None else n, role or "unknown", text or "")
        for c, n, role, text in rows
        if c == conv_id
    }
    return [turn[1:] for turn in sorted(distinct_turns)]


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_common_prefix_is_rendered_once_and_loss_spans_cover_only_responses(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "bot", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [*prompt_turns, (1, 3, "bot", "4")]
    rejected = [*prompt_turns, (1, 7, "bot", "5"), (1, 8, "user", "No")]
    result = run_format_preferences(
        spark, chosen, rejected, template=ChatTemplate("[", "] ", "$", " ", ("bot",))
    )
    assert result.first().asDict(recursive=True) == {
        "conv_id": 1,
        "part": 0,
        "prompt_turns": 3,
        "prompt": "[user] Hi$ [bot] Hello$ [user] 2+2?$ ",
        "chosen_turns": 1,
        "chosen": "[bot] 4$ ",
        "chosen_spans": [{"start": 6, "end": 8}],
        "rejected_turns": 2,
        "rejected": "[bot] 5$ [user] No$ ",
        "rejected_spans": [{"start": 6, "end": 8}],
    }
    assert not any(
        node in get_final_plan(result) for node in ("Python", "InArrow", "InPandas")
    )


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_pairs_match_reference_rendering_on_edge_cases(spark, turns_per_part):
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", "system", None]
    texts = [None, "", "🌱 é", "<|im_end|>\n", "x" * 20_000]
    turn_keys = [
        (conv_id, turn)
        for conv_id in [None, *range(60)]
        for turn in range(rng.randint(1, 12))
    ]
    chosen = [(*key, rng.choice(roles), rng.choice(texts)) for key in turn_keys]
    chosen += [
        (1, None, "user", "unnumbered"),
        (2, 0, "user", "tied"),
        (3, -5, "user", "early"),
        *chosen[:30],
    ]
    rejected = [
        (*row[:3], "other") if rng.random() < 0.1 else row
        for row in chosen
        if rng.random() < 0.95
    ]
    rejected = [
        (conv_id, turn and 2 * turn, *rest) for conv_id, turn, *rest in rejected
    ]
    chosen, rejected = [*chosen, (70, 0, "assistant", "alone")], [
        *rejected,
        (71, 0, "assistant", "alone"),
    ]

    rows = (
        run_format_preferences(spark, chosen, rejected, turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    )
    assert max(row.prompt_turns + row.chosen_turns for row in rows) <= turns_per_part
    assert {row.conv_id for row in rows} == {row[0] for row in chosen + rejected}
    for conv_id in {row.conv_id for row in rows}:
        parts = [row for row in rows if row.conv_id == conv_id]
        turns_by_side = {
            "chosen": get_conversation_turns(chosen, conv_id),
            "rejected": get_conversation_turns(rejected, conv_id),
        }
        common_prefix = [
            chosen_turn
            for chosen_turn, _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(*turns_by_side.values())
            )
        ]
        assert "".join(part.prompt for part in parts) == render(common_prefix)
        for side, turns in turns_by_side.items():
            rest = turns[len(common_prefix) :]
            span_texts = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_spans"]
            ]
            assert "".join(part[side] for part in parts) == render(rest)
            assert span_texts == [
                f"{text}<|im_end|>" for role, text in rest if role == "assistant"
            ]


def test_empty_inputs_return_no_pairs(spark):
    assert run_format_preferences(spark, [], []).collect() == []
