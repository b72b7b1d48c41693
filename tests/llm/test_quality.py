"""Tests for the k-nearest-neighbour (kNN) quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from reelgauge.llm import queries
from reelgauge.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    compute_top_singular_vectors,
    score_quality,
    predict_knn,
)
from reelgauge.llm.quality_terms import FEATURE_GROUPS, count_terms, normalize_rows
from tests.comparing import physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    make_corrupted_text,
    prose,
    table,
    with_clashing_columns,
)

LABEL_COLUMNS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    texts = (
        [make_corrupted_text(n) if n % 2 else prose(60, n) for n in range(160)]
        + [make_corrupted_text(1)] * 80
        + [None]
    )
    labels = [(n, int(n < 160 and n % 2 == 0)) for n in range(240)] + [
        (240, None),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    return fit_quality_model(
        docs,
        with_clashing_columns(table(spark, labels, LABEL_COLUMNS)),
        max_examples=200,
    )


def test_counts_every_word_in_each_feature_group():
    counts = count_terms(pa.array(["a b a b b", "", "b"]))
    counts_by_group = dict(
        zip(
            FEATURE_GROUPS,
            np.hsplit(
                counts, np.cumsum([group.slots for group in FEATURE_GROUPS.values()])
            ),
        )
    )
    assert [
        list(group_counts.sum(axis=1)) for group_counts in counts_by_group.values()
    ] == [[5, 0, 1]] * 4 + [[1, 1, 1]]
    assert counts_by_group["repetition"].tolist() == [
        [2, 1, 1, 1],
        [0, 0, 0, 0],
        [1, 0, 0, 0],
    ]


def test_top_singular_vectors_match_numpy_svd():
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(80, 30)) * 0.6 ** np.arange(30)).astype(np.float32)
    similarities = (
        compute_top_singular_vectors(matrix, 4).T @ np.linalg.svd(matrix).Vh[:4].T
    )
    assert np.abs(similarities) == pytest.approx(np.eye(4), abs=1e-3)


def test_knn_predictions_match_brute_force():
    rng = np.random.default_rng(1)
    train_vectors = normalize_rows(rng.random((200, 6)))
    query_vectors = normalize_rows(rng.random((40, 6)))
    labels = rng.random(200)
    expected = []
    for vector in query_vectors:
        similarities, neighbour_labels = zip(
            *sorted(zip(train_vectors @ vector, labels))[-5:]
        )
        expected.append(np.average(neighbour_labels, weights=similarities))
    assert predict_knn(
        QualityModel(None, None, train_vectors, labels), query_vectors, 5
    ) == pytest.approx(expected)


def test_knn_includes_tied_neighbours_and_falls_back_to_mean_label():
    tied_model = QualityModel(
        None,
        None,
        np.array([[1.0, 0], [1, 0], [0, 1], [0, 1]]),
        np.array([1.0, 0, 1, 1]),
    )
    assert predict_knn(tied_model, np.array([[1.0, 0], [-1, 0]]), 1).tolist() == [
        0.5,
        0.75,
    ]


def test_training_examples_are_capped_and_deduplicated(model):
    assert 100 < len(model.labels) <= 160


def test_handles_edge_case_rows(spark, model):
    text_with_corrupted_tail = " ".join(
        [prose(300, 7), *[make_corrupted_text(1)] * 1500]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, prose(70, 900)),
        (4, text_with_corrupted_tail),
        *[(5, make_corrupted_text(901))] * 2,
        (None, make_corrupted_text(902)),
    ]
    docs = with_clashing_columns(table(spark, rows))
    scored = score_quality(docs, model)
    assert "Exchange" not in physical_plan(scored)
    (
        null_id_score,
        null_text_score,
        empty_score,
        clean_score,
        long_score,
        first_dup_score,
        second_dup_score,
    ) = (score for _, score in collect_sorted_tuples(scored))
    assert 0 <= null_text_score == empty_score <= 1
    assert (
        clean_score
        > 0.9
        > 0.1
        > max(null_id_score, long_score, first_dup_score)
        >= second_dup_score
        == first_dup_score
    )
    assert collect_sorted_tuples(
        drop_low_quality(docs.filter("text <> ''"), model, 0.3), "doc_id"
    ) == [(3,)]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_filter_scores_rows_independently_in_one_pass(spark, model):
    clean_text = prose(70, 900)
    docs = with_clashing_columns(
        table(
            spark,
            [
                (doc_id, text)
                for doc_id in (None, 1)
                for text in (clean_text, make_corrupted_text(901))
            ],
        )
    )
    filtered_docs = drop_low_quality(docs, model, 0.3)
    plan = physical_plan(filtered_docs)
    assert (plan.count("Exchange"), plan.count("EvalPython")) == (0, 1)
    assert filtered_docs.dtypes == docs.dtypes
    assert collect_sorted_tuples(filtered_docs, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
    ]


def test_invalid_utf8_is_replaced_for_scoring_and_preserved_in_output(spark):
    # The first two texts deliberately contain invalid UTF-8.
    texts = [
        prose(60, 1).encode() + b" a\xff",
        make_corrupted_text(2).encode() + b"\xc3",
        f"{prose(60, 1)} a\ufffd".encode(),
    ]
    docs = documents(spark, map(bytes.hex, texts)).selectExpr(
        "doc_id", "string(unhex(text)) AS text"
    )
    fitted_model = fit_quality_model(
        docs, table(spark, [(0, 1), (1, 0)], LABEL_COLUMNS)
    )
    assert collect_sorted_tuples(score_quality(docs, fitted_model, neighbours=1)) == [
        (0, 1),
        (1, 0),
        (2, 1),
    ]
    filtered_docs = drop_low_quality(docs, fitted_model, 0.3, neighbours=1)
    assert collect_sorted_tuples(filtered_docs, "doc_id", "binary(text)") == [
        (0, texts[0]),
        (2, texts[2]),
    ]


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), table(spark, [], LABEL_COLUMNS)
    )
    assert collect_sorted_tuples(
        score_quality(documents(spark, ["words", None]), untrained_model)
    ) == [(0, 0.5), (1, 0.5)]


@pytest.mark.usefixtures("as_in_production")
def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small, tmp_path
):
    true_labels = dict(
        zip(
            *run_corpus_sql("SELECT doc_id, quality FROM labels", small)
            .to_pydict()
            .values()
        )
    )
    predictions = queries.quality_scores(spark, small)
    held_out = [
        row
        for row in predictions.collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = spark.read.parquet(f"{small}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{small}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions)
