"""Tests that near-duplicate clustering of documents and lines matches a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import bag_minhash, line_dedup, similarity
from emberline.llm.components import connected_components
from emberline.llm.corpus import WHITESPACE
from emberline.llm.line_dedup import remove_similar_lines
from emberline.llm.near_dedup import drop_near_duplicates, flag_near_duplicates
from tests.llm.brute_force import (
    sort_by_id,
    find_connected_components,
    jaccard_similarity,
    shingles,
    split_words,
)
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
)
from tests.support import make_df, get_executed_plan, written_plans


def make_similar_texts(n_words: int) -> list[str]:
    """Generate a chain of small edits, variants around the similarity threshold, and texts with a shared prefix."""
    generator = TextGenerator(n_words)
    texts = [generator.prose(n_words)]
    while len(texts) < 20:
        texts.append(generator.edited(texts[-1], 1))
    original = generator.prose(n_words)
    prefix = generator.prose(n_words)
    texts += [generator.edited(original, n_edits % 6) for n_edits in range(60)]
    texts += [
        f"{prefix} {generator.prose(n_words * (2 + n % 10) // 30)}" for n in range(90)
    ]
    texts += (
        [original] * 40
        + [original.upper()]
        + [generator.prose(n_words) for _ in range(20)]
    )
    generator.random.shuffle(texts)
    return texts


@pytest.fixture(params=["calm", "crowded"])
def buckets(request, monkeypatch):
    if request.param == "crowded":
        request.getfixturevalue("tiny_tasks")
        monkeypatch.setattr(similarity, "CROWDED_STRANGERS", 6)
        monkeypatch.setattr(similarity, "SLICE_MEMBERS", 8)


def test_document_clusters_match_brute_force(spark, buckets):
    repeated_shingle_texts = ["a b c d e f " * repeats for repeats in (10, 12, 30)]
    rows = sort_by_id(
        [
            *enumerate(
                [*make_similar_texts(120), *repeated_shingle_texts, "a b", "A  b"]
            ),
            *make_edge_case_rows(1000),
        ]
    )
    roots = find_connected_components(
        [shingles(tuple(split_words((text or "").lower())), 5) for _, text in rows]
    )
    expected = [
        (rows[n][0], rows[root][0], roots.count(root), n == root)
        for n, root in enumerate(roots)
    ]
    result = flag_near_duplicates(documents(spark, rows))
    assert Counter(
        map(tuple, result.select("doc_id", "class_id", "class_size", "kept").collect())
    ) == Counter(expected)
    assert_extra_columns_preserved(result, "kept")


def test_keeps_one_line_per_cluster(spark, buckets):
    lines = [
        *make_similar_texts(30),
        "",
        " short ",
        "short",
        "shorT",
        "\r",
        "😀😀😀😀😀😀😀😀😀",
        "😀😀😀😀😀😀😀😀",
    ]
    rows = [
        *enumerate("\n".join(lines[start::40]) for start in range(40)),
        *make_edge_case_rows(1000),
    ]
    distinct_rows = sort_by_id(list(dict.fromkeys(rows)))
    stripped = [
        line.strip(WHITESPACE)
        for _, text in distinct_rows
        for line in (text or "").split("\n")
    ]
    roots = find_connected_components(
        [Counter(set(shingles(line, 8))) for line in stripped]
    )
    keep_flags = iter(
        not line or root == n for n, (line, root) in enumerate(zip(stripped, roots))
    )
    expected = []
    for doc_id, text in distinct_rows:
        doc_lines = (text or "").split("\n")
        kept_lines = [line for line in doc_lines if next(keep_flags)]
        n_lines = sum(bool(line.strip(WHITESPACE)) for line in doc_lines)
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                n_lines,
                len(doc_lines) - len(kept_lines),
            )
        )

    result = remove_similar_lines(documents(spark, rows))
    assert Counter(
        map(tuple, result.select("doc_id", "text", "n_lines", "n_removed").collect())
    ) == Counter(expected)
    assert_extra_columns_preserved(result)
    assert "Python" not in get_executed_plan(result)


def test_detects_lines_just_above_similarity_threshold(spark):
    generator, pairs = TextGenerator(), []
    while len(pairs) < 500:
        line = generator.prose(generator.random.randint(12, 50))
        edited_line = generator.edited(line, generator.random.randint(1, 3))
        if (
            0.8
            <= jaccard_similarity(
                *(Counter(set(shingles(text, 8))) for text in (line, edited_line))
            )
            < 0.83
        ):
            pairs.append(f"{line}\n{edited_line}")
    assert (
        sum(
            row.n_removed
            for row in remove_similar_lines(
                documents(spark, enumerate(pairs))
            ).collect()
        )
        >= 495
    )


def test_line_verification_uses_set_similarity_without_array_set_functions(spark):
    generator, lines = TextGenerator(), []
    for _ in range(10):
        phrase = f"{generator.prose(15)} "
        lines += [
            phrase * 2 + "end",
            phrase * 9 + "end",
            phrase * 9 + generator.prose(8),
        ]
    roots = find_connected_components(
        [Counter(set(shingles(line, 8))) for line in lines]
    )
    with written_plans() as plans:
        result = (
            remove_similar_lines(documents(spark, enumerate(lines)))
            .orderBy("doc_id")
            .collect()
        )
    assert (
        [row.n_removed for row in result]
        == [int(root != n) for n, root in enumerate(roots)]
        == [0, 1, 0] * 10
    )
    assert plans and not any(
        "array_distinct" in plan or "array_intersect" in plan for plan in plans
    )


@pytest.mark.parametrize("bands, band_rows", [(10, 4), (5, 3)])
def test_pruning_high_shingle_hashes_preserves_lsh_buckets(spark, bands, band_rows):
    generator = TextGenerator()
    texts = [
        *(generator.prose(n_words) for n_words in range(1, 400)),
        *(letter * 3000 for letter in "abcdé😀"),
        "x",
    ]
    lines_df = make_df(spark, list(enumerate(texts)), "node bigint, text string")
    pruned_df, unpruned_df = (
        line_dedup._band_buckets(lines_df, 8, bands, band_rows, prune)
        for prune in (True, False)
    )
    assert 6 <= pruned_df.filter("not settled").count() < 40
    assert sorted(
        line_dedup._compute_lsh_buckets(lines_df, 8, bands, band_rows).collect()
    ) == sorted(unpruned_df.drop("settled").collect())


@pytest.mark.parametrize("operator", [drop_near_duplicates, remove_similar_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "one, other",
    [("a" * 9 + "b", "a" * 3 + "bb"), ("a" * 700, "a" * 1000), ("abcdef", "defgh")],
)
def test_signature_match_rate_approximates_multiset_jaccard(one, other):
    signatures = bag_minhash.compute_signatures(
        bag_minhash.build_shingle_multisets(
            pa.array([" ".join(one), " ".join(other)]), 1
        ),
        2000,
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        jaccard_similarity(Counter(one), Counter(other)), abs=0.035
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["", "x " * 500, TextGenerator().prose(300)])
    individual_signatures = [
        bag_minhash.compute_signatures(
            bag_minhash.build_shingle_multisets(texts[n : n + 1], 5), 125
        )
        for n in range(3)
    ]
    assert np.array_equal(
        np.vstack(individual_signatures),
        bag_minhash.compute_signatures(
            bag_minhash.build_shingle_multisets(texts, 5), 125
        ),
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, node) for node in range(200, 300)),
        (7, 7),
        (400, 400),
    ]
    components = connected_components(
        make_df(spark, edges, "node bigint, other bigint")
    ).collect()
    assert sorted(components) == [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in range(201, 301)),
    ]
