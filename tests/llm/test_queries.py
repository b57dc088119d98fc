"""Tests for the built-in queries and the pipeline, on the sample corpus and an edge-case corpus."""

import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark import TaskContext

import corpus_pipeline
from emberline.llm import queries, queries_sql, recipe
from emberline.llm.bpe import SPLIT_PATTERN, read_ranks
from emberline.llm.corpus import read_corpus
from emberline.llm.staging import save
from tests.llm.brute_force import flag_repeated_ngrams, find_true_spans
from tests.llm.corpora import (
    FULL_DOCS_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
    make_repetitive_rows,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
)


def add_doc_metadata(rows: list[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            "en",
            [None, "a", "b"][(doc_id or 0) % 3],
            text and len(text) or 0,
        )
        for doc_id, text in rows
    ]


def write_corpus(corpus_dir: Path, rows: list[tuple], labels: list[tuple] = ()) -> str:
    pq.write_table(
        make_arrow_table(add_doc_metadata(rows), FULL_DOCS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), make_repetitive_rows())


@pytest.mark.parametrize("corpus", ["small_archive", "awkward_corpus"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.source_mix, queries_sql.SOURCE_SIZES),
    ],
    ids=["exact", "substring", "sizes"],
)
def test_queries_match_reference_sql(spark, request, corpus, query, sql):
    corpus_dir = request.getfixturevalue(corpus)
    expected = run_sql(sql, corpus_dir)
    assert_same_rows(query(spark, corpus_dir).select(expected.column_names), expected)


def test_byte_counts_and_digests_are_correct_after_read_task_retries(
    spark, small_archive, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = read_corpus(spark, small_archive)
    monkeypatch.setattr(
        queries,
        "read_corpus",
        lambda *_: docs.mapInArrow(fail_first_attempt, docs.schema),
    )
    ids, texts = zip(
        *(
            (doc_id, text.encode())
            for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
        )
    )
    assert collect_sorted_tuples(queries.suffix_array_dedup(spark, small_archive)) == [
        (
            doc_id,
            len(text),
            sum(mask),
            len(find_true_spans(mask)),
            sha256(bytes(b for b, is_removed in zip(text, mask) if not is_removed)),
        )
        for doc_id, text, mask in zip(ids, texts, flag_repeated_ngrams(texts, 400))
    ]


def test_token_digests_match_tiktoken(spark, awkward_corpus):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], recipe.RANKS_FILE))
    encode = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    encoded = [
        (doc_id, (text or "").encode(), encode(text or ""))
        for doc_id, text in make_repetitive_rows()
    ]
    expected = [
        (n, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for n, text, ids in encoded
    ]
    assert Counter(
        collect_sorted_tuples(queries.bpe_round_trip(spark, awkward_corpus))
    ) == Counter(expected)


def test_license_scan_counts_base_phrases_separately(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        [(1, "Use the MIT License or CC BY-NC; all rights reserved."), (2, None)],
    )
    assert [
        row[:7]
        for row in collect_sorted_tuples(queries.license_scan(spark, corpus_dir))
    ] == [
        (1, 11, 2, 2, 5, "cc-by,mit", "cc-by,cc-by-nc,mit,rights-reserved"),
        (2, 0, 0, None, None, "", ""),
    ]


def test_each_pipeline_stage_applies_its_transformation(spark, tmp_path):
    generator = TextGenerator()
    footer = generator.prose(8)
    short_lines = [generator.prose(4) for _ in range(40)]
    clean = [(n, f"{generator.prose(80)}\n{footer}") for n in range(60)]
    junk = [
        (n, "$$$ ".join(generator.prose(80).upper().split())) for n in range(60, 80)
    ]
    duplicates = [
        (80, clean[0][1]),
        (81, ".\n".join(short_lines)),
        (82, ". ".join(short_lines)),
    ]
    labels = [*((n, int(n < 60), 0) for n in range(30, 70)), (81, 1, 0)]
    corpus_dir = write_corpus(tmp_path, [], labels)
    stage_outputs = []
    docs = documents(
        spark, add_doc_metadata(clean + junk + duplicates), FULL_DOCS_SCHEMA
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = save(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        assert_extra_columns_preserved(docs)
        stage_outputs.append(collect_sorted_tuples(docs, "doc_id", "text", "n_chars"))

    filtered, line_deduped, doc_deduped, mixed = stage_outputs
    assert [row[:2] for row in filtered] == clean + duplicates
    expected_rows = [
        clean[0],
        *((n, text.removesuffix(f"\n{footer}")) for n, text in clean[1:]),
        *duplicates[1:],
    ]
    assert line_deduped == [(n, text, len(text)) for n, text in expected_rows]
    assert doc_deduped == line_deduped[:-1]
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    assert len(mixed) == pytest.approx(1.5 * len(doc_deduped), abs=3)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert collect_sorted_tuples(encoded, "doc_id", "round_trips") == [
        (row[0], True) for row in mixed
    ]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows(0)], ids=["empty", "awkward"])
def test_pipeline_runs_end_to_end_without_labels(spark, tmp_path, rows):
    encoded = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    assert bool(encoded) == bool(rows)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )
