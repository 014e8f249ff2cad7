"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from pointstream.llm.conversations import (
    EditCosts,
    repair_conversations,
    build_repair_report,
)
from pointstream.llm.derivations import Transition, find_min_cost_transitions
from pointstream.llm.tables import SCHEMAS
from pointstream.plans.small_frames import create_small_df
from tests.llm.support import sort_records, make_random_text, with_conflicting_columns
from tests.support import rows

CHEAP_INSERTS = EditCosts(rerole=3, delete=2, insert=1, truncated=1)


def make_turns_df(spark, records):
    return create_small_df(spark, records, SCHEMAS["conversations"])


def find_turn_errors(turns):
    messages = [turn[1:] for turn in turns]
    for index, (role, text) in enumerate(messages):
        if not (stripped := text.strip(" \t\n\v\f\r")):
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def choices(turns, costs):
    """Yield the candidate ``cost, audit, messages`` edits for each insertion point and turn."""
    roles = ("user", "assistant")
    insertions = [
        (costs.insert * n, "I" * n, [(role, "") for role in inserted])
        for n in range(3)
        for inserted in product(roles, repeat=n)
    ]
    yield insertions
    for (_, role, text), error in zip(turns, find_turn_errors(turns)):
        penalty = costs.truncated * (error == "truncated")
        keep_options = [(penalty, "K", [(role, text)])]
        keep_options += [
            (penalty + costs.rerole, "R", [(new_role, text)]) for new_role in roles
        ]
        yield [
            (costs.delete, "D", []),
            *(keep_options if error in (None, "truncated") else []),
        ]
        yield insertions


def get_role_initials(messages):
    return "".join(role[:1] or " " for role, _ in messages)


def find_min_cost_edits(turns, costs):
    """Search all edits, keeping only the cheapest edit script for each sequence of role initials."""
    best = {"": (0, "", [])}
    for options in choices(turns, costs):
        candidates = sorted(
            (
                tuple(a + b for a, b in zip(*pair))
                for pair in product(best.values(), options)
            ),
            reverse=True,
        )
        best = {get_role_initials(script[2]): script for script in candidates}
        best = {
            key: script
            for key, script in best.items()
            if re.fullmatch("s?(ua)*u?", key)
        }
    return min(
        script for key, script in best.items() if re.fullmatch("(s?(ua)+)?", key)
    )


def reference_report(conv_id, turns, costs=EditCosts()):
    turns = sort_records((turn, role or "", text or "") for turn, role, text in turns)
    turn_numbers = {turn for turn, *_ in turns} - {None}
    errors = list(find_turn_errors(turns))
    initials = get_role_initials(turn[1:] for turn in turns)
    cost, audit, messages = find_min_cost_edits(turns, costs)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(errors.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest(),
    )


def make_random_turns(n_convs, max_turns, seed):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "User",
        "tool",
        "",
        None,
    ]
    texts = [None, "", " \v\n", "Same.", "Same.", "cut off", "Fine?\n", "é!\xa0"]
    return [
        (
            conv_id or None,
            rng.choice([None, turn - 1, *[turn] * 20]),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.3 else f"Message {turn}.",
        )
        for conv_id in range(n_convs)
        for turn in range(rng.randint(1, max_turns))
    ]


def reference_reports(records, costs):
    grouped = defaultdict(list)
    for conv_id, *turn in records:
        grouped[conv_id].append(turn)
    return sort_records(
        reference_report(conv_id, turns, costs) for conv_id, turns in grouped.items()
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), CHEAP_INSERTS], ids=["usual", "cheap inserts"]
)
def test_repair_selects_min_cost_edits_with_lexicographic_tie_break(spark, costs):
    records = make_random_turns(300, 9, seed=0)
    repaired = repair_conversations(
        with_conflicting_columns(make_turns_df(spark, records)), costs
    )
    assert rows(build_repair_report(repaired)) == reference_reports(records, costs)


@pytest.mark.parametrize(
    ("costs", "size"), [(EditCosts(), "small"), (CHEAP_INSERTS, "huge")]
)
def test_splitting_conversations_does_not_change_repair(spark, request, costs, size):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    records = (
        make_random_turns(8, 70, seed=1)
        + [(9, 0, "user", "Again.")] * 60
        + [(10, 0, "x", "Hi.")]
    )
    repaired = repair_conversations(
        make_turns_df(spark, records), costs, turns_per_part=6
    )
    assert rows(build_repair_report(repaired)) == reference_reports(records, costs)


def test_large_conversation_is_split_into_bounded_parts(spark):
    n = 30_000
    turns = spark.range(n).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0 OR id % 1000 = 999, 'user', 'assistant') AS role",
        "concat('Message ', id, '.') AS text",
    )
    parts = rows(repair_conversations(turns), "part", "audit", F.size("messages"))
    assert max(size for *_, size in parts) == 1_000
    assert "".join(audit for _, audit, _ in parts) == ("K" * 999 + "R") * 30


def test_repair_returns_per_turn_edits_and_repaired_messages(spark):
    texts = ["Be brief.", "Hi!", "Hi!", "Hello.", "", "Bye."]
    records = [
        (1, 2 * n, "user" if n else "system", text) for n, text in enumerate(texts)
    ]
    result = repair_conversations(
        make_turns_df(spark, records), EditCosts(1, 3, 2)
    ).first()
    assert result.edits == [
        ("K", 0, "system", None),
        ("K", 2, "user", None),
        ("D", 4, "user", "duplicate"),
        ("I", None, "assistant", None),
        ("K", 6, "user", None),
        ("D", 8, "user", "blank"),
        ("R", 10, "assistant", None),
    ]
    assert result.messages == [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("assistant", ""),
        ("user", "Hello."),
        ("assistant", "Bye."),
    ]
    assert (result.gaps, result.illegal, result.cost, result.is_whole) == (
        5,
        4,
        9,
        True,
    )


def test_search_stops_early_when_goal_is_reached():
    transitions = [
        Transition(0, 0, 0, "K"),
        Transition(0, 1, 1, "R"),
        Transition(1, 1, 0, "K"),
    ]
    assert list(find_min_cost_transitions([transitions] * 5, goal=(0, 0))) == [(0, 0)]
    assert find_min_cost_transitions([transitions] * 5)[0, 1] == Transition(
        0, 1, 1, "KKKKR"
    )


@pytest.mark.parametrize("turns_per_part", [2, 1_000])
def test_very_long_texts_and_extreme_turn_numbers(spark, turns_per_part):
    long_text = make_random_text(200_000, 1)
    turns = [
        (-(2**63), "user", long_text),
        (0, "user", f"{long_text}."),
        (2**63 - 1, "user", long_text),
    ]
    df = make_turns_df(spark, [(1, *turn) for turn in turns])
    (result,) = rows(
        build_repair_report(repair_conversations(df, turns_per_part=turns_per_part))
    )
    assert result == (1, None, *reference_report(1, turns)[2:])
    assert result[7] == "KRD"


def test_empty_input(spark):
    assert (
        rows(build_repair_report(repair_conversations(make_turns_df(spark, [])))) == []
    )
