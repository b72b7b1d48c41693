"""Tests for language identification against a reference backoff implementation and on held-out documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelgauge.llm import queries
from reelgauge.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    score_words,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, lang string"
SYLLABLES = {"north": "ka kö ty sk ra", "south": "la mi ño ra ве"}
TRAINING_TEXTS = {
    lang: prose(300, 0, syllables) for lang, syllables in SYLLABLES.items()
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (1, TRAINING_TEXTS["north"].upper(), "north"),
        (2, TRAINING_TEXTS["south"], "south"),
    ]
    rows += [(3, "zzz", None), (4, None, "mute")]
    return fit_language_model(
        with_clashing_columns(table(spark, rows, COLUMNS)), max_entries=1_000_000
    )


def features(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def plain_scores(word: str) -> list[float]:
    for length in (0, 4, 3, 2, 1):
        tokenized_texts = map(str.split, TRAINING_TEXTS.values())
        counters = [
            Counter(ngram for token in tokens for ngram in features(token, length))
            for tokens in tokenized_texts
        ]
        if known_ngrams := [
            ngram
            for ngram in features(word, length)
            if any(ngram in counts for counts in counters)
        ]:
            return [
                np.mean(
                    [
                        math.log(counts[ngram] / counts.total() * 1e6 or 1)
                        for ngram in known_ngrams
                    ]
                )
                for counts in counters
            ]
    return [0, 0]


def test_word_scores_back_off_to_shorter_ngrams(model):
    words = ["ra", "ка", "kakökatysk", "ñoñoñoве", "xkax", "xxtyx", "xöx", "xx", "ве"]
    assert model.languages == ["north", "south"]
    assert score_words(model, pa.array(words)) == pytest.approx(
        np.array(list(map(plain_scores, words)))
    )


def test_handles_edge_case_rows(spark, model):
    mostly_south = (
        f"{prose(2000, 1, SYLLABLES['north'])} {prose(50_000, 2, SYLLABLES['south'])}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ́!"),
        (4, mostly_south),
        (5, "SKATY" * 9000),
        (6, "xx"),
        *[(None, "Miño.")] * 2,
    ]
    predictions = collect_sorted_tuples(
        identify_languages(with_clashing_columns(table(spark, rows)), model)
    )
    assert [lang for _, lang, _ in predictions] == [
        "south",
        "south",
        "und",
        "und",
        "und",
        "south",
        "north",
        "north",
    ]
    assert [score for *_, score in predictions] == pytest.approx(
        [1, 1, 0, 0, 0, 1, 1, 0.5], abs=0.01
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(table(spark, [], COLUMNS))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, ["words"]), untrained_model)
    ) == [(0, "und", 0)]


def test_pruned_model_respects_max_entries_and_distinguishes_languages(spark):
    rows = [
        (doc_id, text, lang)
        for doc_id, (lang, text) in enumerate(TRAINING_TEXTS.items())
    ]
    pruned_model = fit_language_model(
        table(spark, rows, COLUMNS), max_documents=None, max_entries=200
    )
    assert (
        sum(
            len(level.gains)
            for level in [pruned_model.words, *pruned_model.grams.values()]
        )
        <= 200
    )
    held_out_docs = documents(
        spark, [prose(5, 9, syllables) for syllables in SYLLABLES.values()]
    )
    assert collect_sorted_tuples(
        identify_languages(held_out_docs, pruned_model), "doc_id", "lang_pred"
    ) == list(enumerate(SYLLABLES))


@pytest.mark.usefixtures("as_in_production")
def test_query_is_accurate_on_held_out_documents_with_masked_labels(
    spark, small, tmp_path
):
    true_labels = dict(
        zip(
            *run_corpus_sql("SELECT doc_id, lang FROM documents", small)
            .to_pydict()
            .values()
        )
    )
    masked_lang_expr = "if(crc32(string(doc_id)) % 4 = 2, 'secret', lang) AS lang"
    spark.read.parquet(f"{small}/documents.parquet").selectExpr(
        "doc_id", "text", masked_lang_expr
    ).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.language_id(spark, str(tmp_path)).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
