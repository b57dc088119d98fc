"""Tests for source mixing: target allocation, min-cost flow and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberline.llm import mixing
from emberline.llm.flow import allocate_capped_shares, solve_min_cost_flow
from emberline.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import DOCS_SCHEMA, assert_extra_columns_preserved, documents

TAGGED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, tags array<string>"


def test_redistributes_excess_from_capped_sources():
    assert allocate_capped_shares(100, [5, 2, 1, 0], [10, 50, 100, 100]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 0]) == [10, 0]
    assert allocate_capped_shares(90, [2, 1], [100, 100]) == [60, 30]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(1, 2), min_size=4, max_size=4),
    st.lists(st.integers(0, 6), min_size=3, max_size=3),
)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    sources_by_pattern = [[0, 1], [1, 2], [0], [2]]

    def compute_objective(flows: list[dict[int, int]]) -> tuple[int, float]:
        if any(
            sum(flow.get(source, 0) for flow in flows) > quota
            for source, quota in enumerate(quotas)
        ):
            return -1, 0
        word_counts = [sum(flow.values()) for flow in flows]
        return sum(word_counts), -sum(
            n_words * (n_words + 1) / size for n_words, size in zip(word_counts, sizes)
        )

    candidate_flows = [
        [
            dict(zip(sources, counts))
            for counts in product(range(5), repeat=len(sources))
            if sum(counts) <= 2 * size
        ]
        for sources, size in zip(sources_by_pattern, sizes)
    ]
    assert compute_objective(
        solve_min_cost_flow(sizes, sources_by_pattern, quotas, 2)
    ) == max(map(compute_objective, product(*candidate_flows)))


def test_overlapping_sources_meet_targets_regardless_of_row_order(spark, tiny_tasks):
    rng = random.Random(0)
    patterns = [["web"]] * 6 + [
        ["web", "code"],
        ["code", "web", "web"],
        ["code"],
        [None],
        ["books"],
        [],
        None,
    ]
    rows = [
        (n, "w " * rng.randint(1, 40), patterns[n % len(patterns)]) for n in range(900)
    ]
    rows += [
        (None, None, ["web"]),
        (1, " ", ["code"]),
        *[(7, "repeated row", ["books"])] * 300,
    ]
    weights = {"web": 3, "code": 3, None: 4, "books": 0.5}
    plans = [
        plan_mix(
            documents(spark, input_rows, TAGGED_DOCS_SCHEMA),
            F.col("tags"),
            weights,
            0.9,
        )
        for input_rows in (rows, rows[::-1])
    ]
    plan_rows, reversed_plan_rows = (sorted(plan.collect(), key=str) for plan in plans)
    assert plan_rows == reversed_plan_rows and len(plan_rows) == len(rows)
    assert_extra_columns_preserved(plans[0], "size")

    sampled_words, targets = Counter(), {}
    for row in plan_rows:
        assert (
            row.copies == sum(use.copies for use in row.uses) <= (2 if row.size else 0)
        )
        for use in row.uses:
            sampled_words[use.source] += use.copies * row.size
            targets[use.source] = use.target
    assert all(
        abs(sampled_words[source] - target) <= 40 for source, target in targets.items()
    )
    assert sampled_words[None] == 2 * sum(
        row.size for row in plan_rows if row.tags == [None]
    )
    assert sum(targets.values()) == pytest.approx(
        0.9 * sum(row.size for row in plan_rows)
    )
    assert (
        targets["web"]
        == pytest.approx(targets["code"])
        == pytest.approx(6 * targets["books"])
    )
    shared_doc_uses = [
        use for row in plan_rows if len(row.uses) == 2 for use in row.uses
    ]
    assert not any(
        use.copies for use in shared_doc_uses if use.source == "web"
    ), "the scarce source gets the shared documents"


def test_mix_emits_one_row_per_copy(spark):
    rows = [
        (1, "a b", ["x"]),
        (1, "a b", ["x"]),
        (2, "c d e f", ["y"]),
        (3, "g " * 50_000, ["z"]),
        (None, None, None),
    ]
    mixed_df = mix_sources(
        documents(spark, rows, TAGGED_DOCS_SCHEMA),
        F.col("tags"),
        {"x": 2, "y": 1},
        scale=12 / 50_008,
    )
    assert Counter((*row[:2], row.taken_for) for row in mixed_df.collect()) == {
        (1, "a b", "x"): 4,
        (2, "c d e f", "y"): 1,
    }
    assert_extra_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            documents(spark, [], TAGGED_DOCS_SCHEMA), F.col("tags"), {}
        ).collect()
        == []
    )


def test_rejects_too_many_source_patterns(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="sets of sources"):
        plan_mix(
            documents(spark, [(1, "a", ["x"]), (2, "b", ["y"])], TAGGED_DOCS_SCHEMA),
            F.col("tags"),
            {},
        )
