"""All chat turns in this file are synthetic test data."""

import random
from itertools import groupby

import pytest

from hirehouse.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.support import with_extra_columns
from tests.support import assert_rows, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate("<", ">", "|")


def brute_force(chosen, rejected, conv_id):
    def get_turns(rows):
        conv_turns = (row[1:] for row in rows if row[0] == conv_id)
        distinct = {
            (turn is None, turn or 0, role or "unknown", text or "")
            for turn, role, text in conv_turns
        }
        return [turn[2:] for turn in sorted(distinct)]

    def render(turns):
        return "".join(f"<{role}>{text}|" for role, text in turns)

    sides, prefix_len = (get_turns(chosen), get_turns(rejected)), 0
    while (
        prefix_len < min(map(len, sides))
        and sides[0][prefix_len] == sides[1][prefix_len]
    ):
        prefix_len += 1
    loss_targets = (
        [f"{text}|" for role, text in side[prefix_len:] if role == "assistant"]
        for side in sides
    )
    return (
        prefix_len,
        render(sides[0][:prefix_len]),
        *(render(side[prefix_len:]) for side in sides),
        *loss_targets,
    )


def merge_parts(parts):
    texts = (
        "".join(part[name] for part in parts)
        for name in ("prompt", "chosen", "rejected")
    )
    loss_targets = (
        [part[side][start:end] for part in parts for start, end in part[f"{side}_mask"]]
        for side in SIDES
    )
    return sum(part.prompt_turns for part in parts), *texts, *loss_targets


def test_common_prefix_becomes_prompt_and_loss_masks_cover_responses(spark):
    prompt = [(1, 0, "user", "Hi")]
    chosen = create_df(
        spark,
        TURNS_SCHEMA,
        [*prompt, (1, 1, "assistant", "Hé😀"), (1, 2, "user", "Ok")],
    )
    rejected = create_df(
        spark, TURNS_SCHEMA, [*prompt, (1, 1, "assistant", "No"), (1, 2, "user", "Ok")]
    )
    row = format_preferences(chosen, rejected).first()
    assert (row.part, row.prompt_turns, row.prompt, row.trainable) == (
        0,
        1,
        "<|im_start|>user\nHi<|im_end|>\n",
        True,
    )
    assert (
        row.chosen
        == "<|im_start|>assistant\nHé😀<|im_end|>\n<|im_start|>user\nOk<|im_end|>\n"
    )
    assert (list(map(tuple, row.chosen_mask)), list(map(tuple, row.rejected_mask))) == (
        [(22, 36)],
        [(22, 35)],
    )


@pytest.mark.parametrize("turns_per_row", [2_000, 7])
def test_malformed_pairs_match_brute_force_for_any_part_size(harsh, turns_per_row):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None]
    texts = ["a", "b😀", "", None, "x\ny"]
    chosen = [
        (
            conv_id,
            rng.choice([turn, turn, turn, 1, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(60)]
        for turn in range(rng.randint(0, 12))
    ]
    rejected = [
        row if rng.random() < 0.9 else (*row[:3], "other")
        for row in chosen
        if rng.random() < 0.95
    ]
    long_conv = [(100, 3 * turn, roles[turn % 2], f"t{turn}") for turn in range(200)]
    chosen += [*chosen[:40], *long_conv, (101, 0, "assistant", "long " * 200_000)]
    rejected += [
        *long_conv[:90],
        (100, 270, "assistant", "fork"),
        *long_conv[91:],
        (102, 0, "assistant", "alone"),
    ]

    sides = (
        with_extra_columns(create_df(harsh, TURNS_SCHEMA, rows), "id", "side", "part")
        for rows in (chosen, rejected)
    )
    rows = (
        format_preferences(*sides, TEMPLATE, turns_per_row=turns_per_row)
        .orderBy("conv_id", "part")
        .collect()
    )
    actual = {
        conv_id: merge_parts(list(parts))
        for conv_id, parts in groupby(rows, lambda row: row.conv_id)
    }
    assert actual == {
        conv_id: brute_force(chosen, rejected, conv_id)
        for conv_id, *_ in chosen + rejected
    }
    assert max((row.prompt + row.chosen).count("|") for row in rows) <= turns_per_row
    assert all(
        row.trainable == bool(row.chosen_mask and row.rejected_mask) for row in rows
    )


def test_empty_tables(spark):
    assert_rows(
        format_preferences(
            create_df(spark, TURNS_SCHEMA, []), create_df(spark, TURNS_SCHEMA, [])
        ),
        [],
    )
