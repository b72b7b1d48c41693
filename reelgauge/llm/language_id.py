"""Language identification by word-first backoff (Jauhiainen et al., "HeLI, a word-based backoff method").

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words back off
to the mean score of their known character n-grams, using the longest n-gram length with a match. The
predicted language of a text is the one with the highest total word score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.text import lower_case
from reelgauge.llm.batches import (
    concatenated_ranges,
    unflatten_from_bytes,
    flatten_to_bytes,
    map_batches,
    split_words,
)
from reelgauge.llm.sampling import bounded_sample
from reelgauge.llm.text import select_text_columns
from reelgauge.scratch import staged
from reelgauge.sources.inputs import collect_config_table, create_small_dataframe

UNDETERMINED = "und"

# Smoothing: a known feature missing from a language gets the minimum retained frequency divided by this factor.
_UNSEEN_PENALTY = 10


class NgramLevel(NamedTuple):
    """One backoff level (words, or n-grams of one length), stored as a sparse feature-by-language matrix.

    Feature ``i`` has one entry per language it was seen in, at ``bounds[i]:bounds[i + 1]`` (CSR layout).
    An entry's gain is its log frequency minus the smoothed log frequency of an unseen feature.
    """

    features: pa.StringArray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


class LanguageModel(NamedTuple):
    """The sorted languages, the word level, and the n-gram levels keyed by length, longest first."""

    languages: list[str]
    words: NgramLevel
    grams: dict[int, NgramLevel]


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace each run of characters other than letters and combining marks with a space."""
    return F.regexp_replace(lower_case(text), r"[^\p{L}\p{M}]+", " ")


def _count_features(docs: DataFrame, max_gram: int) -> DataFrame:
    """Count each ``feature`` per ``lang``: whole words (``length`` 0) and n-grams of space-padded words."""
    word_counts = (
        docs.select(
            "lang",
            F.explode(F.split(_normalize_text(F.col("text")), " ")).alias("word"),
        )
        .filter("word <> ''")
        .groupBy("lang", "word")
        .count()
    )
    ngram_exprs = [
        f"regexp_extract_all(concat(' ', word, ' '), '(?=(.{{{length}}}))')"
        for length in range(2, max_gram + 1)
    ]
    level_exprs = ["array(word)", "split(word, '')", *ngram_exprs][: max_gram + 1]
    return (
        word_counts.selectExpr(
            "lang",
            "count",
            f"posexplode(array({', '.join(level_exprs)})) AS (length, features)",
        )
        .select("lang", "count", "length", F.explode("features").alias("feature"))
        .groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _build_level(entries: pa.Table, length: int, languages: list[str]) -> NgramLevel:
    entries = entries.filter(pc.field("length") == length).sort_by(
        [("feature", "ascending"), ("lang", "ascending")]
    )
    features = entries["feature"].combine_chunks().dictionary_encode()
    bounds = np.searchsorted(
        features.indices.to_numpy(), np.arange(len(features.dictionary) + 1)
    )
    language_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return NgramLevel(
        features.dictionary, bounds, language_indices, entries["gain"].to_numpy()
    )


def fit_language_model(
    docs: DataFrame,
    max_documents: int | None = 5000,
    max_gram: int = 4,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang``.

    Up to ``max_documents`` whole documents per language are sampled by ID; pass ``None`` to use them all.
    Features are pruned with a frequency threshold that limits the model to ``max_entries`` entries.
    Pruned words back off to their n-grams like any other out-of-vocabulary word.
    """
    labelled = select_text_columns(docs, "lang").filter("lang IS NOT NULL")
    if max_documents is not None:
        labelled = bounded_sample(labelled, "doc_id", max_documents, per="lang")
    with staged(_count_features(labelled, max_gram)) as counts:
        totals_df = counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
        totals = collect_config_table(totals_df, "languages")
        min_frequency = max(len(totals), 1) / max_entries
        frequency = F.col("count") / F.col("total")
        entries = (
            counts.join(
                F.broadcast(
                    create_small_dataframe(docs.sparkSession, totals, totals_df.schema)
                ),
                ["lang", "length"],
            )
            .filter(frequency >= min_frequency)
            .select(
                "length",
                "feature",
                "lang",
                F.log(frequency / min_frequency * _UNSEEN_PENALTY).alias("gain"),
            )
            .toArrow()
        )
    languages = sorted({row.lang for row in totals})
    ngram_levels = {
        length: _build_level(entries, length, languages)
        for length in range(max_gram, 0, -1)
    }
    return LanguageModel(languages, _build_level(entries, 0, languages), ngram_levels)


def _extract_char_ngrams(
    words: pa.StringArray, length: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the character n-grams of the space-padded words and the source word index of each n-gram."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    data, _ = flatten_to_bytes(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    padded_lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
    ngram_counts = np.maximum(padded_lengths - length + 1, 0)
    starts = concatenated_ranges(
        np.cumsum(padded_lengths) - padded_lengths, ngram_counts
    )
    n_bytes = char_offsets[starts + length] - char_offsets[starts]
    ngram_bytes = data[concatenated_ranges(char_offsets[starts], n_bytes)]
    ngrams = unflatten_from_bytes(
        ngram_bytes, np.concatenate([[0], np.cumsum(n_bytes)]), pa.string()
    )
    return ngrams, np.repeat(np.arange(len(words)), ngram_counts)


def _mean_gains(
    level: NgramLevel,
    features: pa.StringArray,
    word_indices: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the mean gain of each word's known features per language, or zeros if the word has none."""
    feature_indices = pc.index_in(features, level.features).fill_null(-1).to_numpy()
    known_indices = feature_indices[feature_indices >= 0]
    word_indices = word_indices[feature_indices >= 0]
    n_entries = level.bounds[known_indices + 1] - level.bounds[known_indices]
    entry_indices = concatenated_ranges(level.bounds[known_indices], n_entries)
    flat_indices = (
        np.repeat(word_indices, n_entries) * shape[1] + level.languages[entry_indices]
    )
    sums = np.bincount(
        flat_indices, level.gains[entry_indices], shape[0] * shape[1]
    ).reshape(shape)
    return sums / np.maximum(np.bincount(word_indices, minlength=shape[0]), 1)[:, None]


def score_words(model: LanguageModel, words: pa.StringArray) -> np.ndarray:
    """Return each word's gain per language, using the first backoff level with a matching feature."""
    n_languages = len(model.languages)
    scores = _mean_gains(
        model.words, words, np.arange(len(words)), (len(words), n_languages)
    )
    for length, level in model.grams.items():
        unscored = np.flatnonzero(~scores.any(axis=1))
        scores[unscored] = _mean_gains(
            level,
            *_extract_char_ngrams(words.take(unscored), length),
            (len(unscored), n_languages),
        )
    return scores


def _identify_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    vocabulary, word_indices, row_indices = split_words(batch["text"])
    gains = np.column_stack(
        [
            np.bincount(row_indices, word_scores[word_indices], batch.num_rows)
            for word_scores in score_words(model, vocabulary).T
        ]
    )
    # Words are not independent observations, so divide the total gain by the square root of the word count.
    logits = (
        gains
        / np.sqrt(np.maximum(np.bincount(row_indices, minlength=batch.num_rows), 1))[
            :, None
        ]
    )
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    predictions = pa.array(model.languages).take(gains.argmax(axis=1))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": pc.if_else(batch["has_letter"], predictions, UNDETERMINED),
            "score": pc.if_else(batch["has_letter"], confidence, 0.0),
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` between 0 and 1 for every row.

    Predictions depend only on the full, untruncated text, so duplicate rows and null IDs get no special
    handling. Ties are broken by language name. Texts that are null or contain no letters get ``und`` with
    score 0, as do all texts if the model has no languages. Empty input returns an empty DataFrame.
    """
    texts = select_text_columns(docs)
    if not model.languages:
        return texts.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    normalized = texts.withColumns(
        {
            "text": _normalize_text(F.col("text")),
            "has_letter": F.col("text").rlike(r"\p{L}"),
        }
    )
    schema = "doc_id long, lang_pred string, score double"
    return map_batches(
        normalized, lambda batch: _identify_batch(batch, broadcast_model.value), schema
    )
