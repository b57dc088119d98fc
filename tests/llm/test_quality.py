"""Tests for the quality classifier: held-out accuracy and the weight of site-level priors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import quality
from emberline.llm.corpus import read_corpus
from emberline.llm.quality import (
    classify_quality,
    fit_quality_models,
    parse_host_and_path,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
)
from tests.support import evaluate_column_function, make_df

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_predictions_match_held_out_labels(spark, medium_archive):
    docs = read_corpus(spark, medium_archive)
    labels = read_corpus(spark, medium_archive, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    predictions = classify_quality(
        docs,
        fit_quality_models(docs, labels.filter(~is_held_out)),
        F.col("source"),
        F.col("lang"),
    )
    rows = predictions.join(
        labels.filter(is_held_out).withColumnRenamed("quality", "good"), "doc_id"
    ).collect()
    assert np.mean([(row.quality >= 0.5) == row.good for row in rows]) >= 0.97
    assert np.mean([row.keep for row in rows if row.good and not row.toxic]) >= 0.98
    assert np.mean([row.keep for row in rows if row.toxic or not row.good]) <= 0.15


def test_site_priors_shift_ambiguous_scores_in_proportion_to_evidence(
    spark, monkeypatch, tiny_tasks
):
    # Stub the text model so that each text, a number, is used directly as its log-odds of being junk.
    monkeypatch.setattr(
        quality,
        "fault_log_odds",
        lambda text, _: F.struct(text.cast("double").alias("junk")),
    )
    site_counts = {
        ("spam", "a"): (2, 58),
        ("news", "a"): (58, 2),
        ("mixed", "good"): (58, 2),
        ("mixed", "bad"): (2, 58),
    }
    site_counts |= {
        ("spam", "b"): (2, 58),
        ("news", "b"): (58, 2),
        ("spam", "new"): (0, 0),
        ("news", "new"): (0, 0),
    }
    site_counts |= {("tiny", "a"): (0, 1), (None, None): (0, 0)}
    rows = [
        (0, text, *site)
        for site, (n_good, n_junk) in site_counts.items()
        for text in ["0", *["-8"] * n_good, *["8"] * n_junk]
    ]
    docs = documents(spark, rows, f"{DOCS_SCHEMA}, host string, path string")
    predictions = classify_quality(
        docs, {"junk": None}, F.col("host"), F.col("path")
    ).collect()

    ambiguous_scores = {
        (row.host, row.path): row.quality for row in predictions if row.text == "0"
    }
    assert (
        ambiguous_scores["spam", "a"] < 0.1 and ambiguous_scores["mixed", "bad"] < 0.1
    )
    assert (
        ambiguous_scores["news", "a"] > 0.9 and ambiguous_scores["mixed", "good"] > 0.9
    )
    assert (
        ambiguous_scores["spam", "a"]
        < ambiguous_scores["spam", "new"]
        < ambiguous_scores[None, None]
        < ambiguous_scores["news", "new"]
    )
    assert ambiguous_scores[None, None] == pytest.approx(0.5)
    assert 0.2 < ambiguous_scores["tiny", "a"] < 0.5
    assert all(row.keep == (row.text == "-8") for row in predictions if row.text != "0")


def test_handles_edge_case_rows_and_labels(spark):
    generator = TextGenerator()
    rows = [
        (
            n,
            (
                generator.prose(60)
                if n % 2
                else "$$$ ".join(generator.prose(60).upper().split())
            ),
        )
        for n in range(60)
    ]
    labels = [(n, n % 2, None) for n in range(40)]
    labels += [(1, 1, None), (3, 0, None), (None, 0, 1), (77, 0, 1), (41, None, 0)]
    docs = documents(spark, [*rows, *make_edge_case_rows(100)])
    models = fit_quality_models(
        docs, make_df(spark, labels, LABELS_SCHEMA), max_rows=30
    )
    result = classify_quality(docs, models, F.lit(None), F.lit(None))
    predictions = result.collect()
    assert list(models) == ["junk"] and len(predictions) == docs.count()
    assert {row.doc_id for row in predictions if row.keep and row[:2] in rows} == set(
        range(1, 60, 2)
    )
    assert all(
        0 <= row.quality <= 1 and (not row.keep or row.text.strip())
        for row in predictions
    )
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("rows, kept", [([], []), ([(1, "text"), (2, None)], [1])])
def test_keeps_all_non_blank_texts_when_there_are_no_labels(spark, rows, kept):
    docs = documents(spark, rows)
    predictions = classify_quality(
        docs,
        fit_quality_models(docs, make_df(spark, [], LABELS_SCHEMA)),
        F.lit("host"),
        F.lit("path"),
    )
    assert [row.doc_id for row in predictions.collect() if row.keep] == kept


def test_parses_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.com/en/1?x=/y/",
        "http://blog.example.org/page.html",
        "not a url",
        None,
    ]
    sites = evaluate_column_function(
        spark, lambda url: F.struct(*parse_host_and_path(url)), urls, "string"
    )
    assert sites == [
        ("example.com", "en"),
        ("blog.example.org", ""),
        (None, None),
        (None, None),
    ]
