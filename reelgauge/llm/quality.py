"""k-nearest-neighbours (k-NN) classifier for document quality.

Texts are embedded with latent semantic analysis (LSA), using the top singular vectors of the labelled
documents' TF-IDF matrix. The labelled embeddings are broadcast and each task runs a brute-force search
by blockwise matrix multiplication, so the neighbours are exact and no text is shuffled.
"""

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.llm.batches import map_batches, split_batches
from reelgauge.llm.quality_terms import (
    N_TERMS,
    count_terms,
    term_vectors,
    normalize_rows,
)
from reelgauge.llm.sampling import bounded_sample
from reelgauge.llm.text import select_text_columns
from reelgauge.scratch import staged
from reelgauge.session import ship_package
from reelgauge.sources.inputs import require_columns

# Keep k small so that a type of low-quality text with only a few labelled examples can still win the vote.
NEIGHBOURS = 7

# Keep batches small: counting terms uses dozens of times more memory than the input text.
_BATCH_BYTES = 1024 * 1024

# Maximum number of document-example dot products computed per block.
_BLOCK_PRODUCTS = 500_000

# Similarities within this tolerance are treated as ties.
_TIE_TOLERANCE = 1e-6


class QualityModel(NamedTuple):
    """IDF weights, the LSA ``basis``, and the embedded training ``examples`` with their labels."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        return normalize_rows(
            term_vectors(texts, self.idf).astype(np.float64) @ self.basis
        )


def _valid_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def _document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency within a partition, with the document count as the last row."""
    counts = np.zeros(N_TERMS + 1, np.int64)
    for batch in split_batches(batches, budget=_BATCH_BYTES):
        counts += np.append(
            np.count_nonzero(count_terms(batch["text"]), axis=0), batch.num_rows
        )
    yield pa.record_batch({"term": np.arange(len(counts)), "n": counts})


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over all documents."""
    ship_package(docs.sparkSession)
    counts = np.zeros(N_TERMS + 1)
    partial_counts = (
        select_text_columns(docs)
        .select(_valid_text())
        .mapInArrow(_document_frequencies, "term long, n long")
    )
    for term, n in partial_counts.groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _labelled_vectors(
    examples: DataFrame, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct term vectors and their mean labels from a bounded table of ``text`` and ``label``."""

    def vectorize(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Term vectors are sparse, so they compress to a fraction of their size.
        vectors = [
            zlib.compress(vector, 1)
            for vector in term_vectors(batch["text"], idf).astype("<f2")
        ]
        return pa.record_batch({"vector": vectors, "label": batch["label"]})

    texts = examples.select(_valid_text(), "label")
    vectors = map_batches(
        texts, vectorize, "vector binary, label double", budget=_BATCH_BYTES
    )
    distinct_vectors = sorted(vectors.groupBy("vector").agg(F.avg("label")).collect())
    matrix = np.empty((len(distinct_vectors), N_TERMS), np.float16)
    for row, (vector, _) in zip(matrix, distinct_vectors):
        row[:] = np.frombuffer(zlib.decompress(vector), "<f2")
    return matrix, np.array([label for _, label in distinct_vectors])


def _row_blocks(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over a float16 matrix in float64 blocks of up to 256 rows."""
    return (
        block.astype(np.float64)
        for block in np.array_split(matrix, len(matrix) // 256 + 1)
    )


def compute_top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration (Halko et al., 2011)."""
    if not len(matrix):
        return np.zeros((matrix.shape[1], 0))
    subspace = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * n_components)
    )
    for _ in range(3):
        subspace = np.linalg.qr(
            sum(block.T @ (block @ subspace) for block in _row_blocks(matrix))
        ).Q
    projected = np.vstack([block @ subspace for block in _row_blocks(matrix)])
    return subspace @ np.linalg.svd(projected, full_matrices=False).Vh[:n_components].T


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, n_components: int = 48
) -> QualityModel:
    """Fit the classifier on ``labels``, a table of ``doc_id`` and ``quality`` in [0, 1].

    IDF weights are computed over all documents. The LSA basis and k-NN examples use up to ``max_examples``
    labelled documents, sampled by id, which bounds the broadcast size. Labels that are null or match
    no document are ignored. Duplicate texts are merged into one example with their mean label.
    """
    texts = select_text_columns(docs)
    idf = inverse_document_frequencies(texts)
    non_null_labels = require_columns(labels, ["doc_id", "quality"], "labels").filter(
        "quality IS NOT NULL"
    )
    doc_labels = (
        non_null_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    with staged(doc_labels) as staged_labels:
        sampled_labels = bounded_sample(staged_labels, "doc_id", max_examples)
        matrix, targets = _labelled_vectors(
            texts.join(F.broadcast(sampled_labels), "doc_id"), idf
        )
    basis = compute_top_singular_vectors(matrix, n_components)
    return QualityModel(
        idf,
        basis,
        normalize_rows(np.vstack([block @ basis for block in _row_blocks(matrix)])),
        targets,
    )


def predict_knn(
    model: QualityModel, vectors: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity."""
    similarities = vectors @ model.examples.T
    k = min(neighbours, len(model.labels))
    kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
    rows, neighbour_indices = np.nonzero(
        similarities >= np.maximum(kth_similarity - _TIE_TOLERANCE, _TIE_TOLERANCE)
    )
    weights = similarities[rows, neighbour_indices]
    weighted_sum = np.bincount(
        rows, weights * model.labels[neighbour_indices], len(vectors)
    )
    total_weight = np.bincount(rows, weights, len(vectors))
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(vectors), model.labels.mean()),
        where=total_weight > 0,
    )


def _score_texts(
    texts: pa.StringArray, model: QualityModel, neighbours: int
) -> pa.DoubleArray:
    vectors = model.embed(texts)
    step = max(_BLOCK_PRODUCTS // len(model.labels), 1)
    scores = [
        predict_knn(model, vectors[start : start + step], neighbours)
        for start in range(0, len(vectors), step)
    ]
    return pa.array(np.concatenate(scores).round(9))


def _score(spark: SparkSession, model: QualityModel, neighbours: int) -> Column:
    """Build the quality score expression for the ``text`` column."""
    if not len(model.labels):
        return F.lit(0.5)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            (pa.record_batch({"text": texts}) for texts in text_batches),
            budget=_BATCH_BYTES,
        ):
            yield _score_texts(batch["text"], broadcast_model.value, neighbours)

    ship_package(spark)
    return score_udf(_valid_text())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row. A higher score means label 1 is more likely.

    The score depends only on the text, which is never truncated, so duplicate rows and null ids are scored
    normally. All examples tied with the k-th neighbour are included. Null text is treated as empty. A text
    similar to no example gets the mean training label, and a model with no examples scores every text 0.5.
    Invalid UTF-8 is read as U+FFFD. Empty input returns an empty result.
    """
    return select_text_columns(docs).select(
        "doc_id", _score(docs.sparkSession, model, neighbours).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, preserving all columns.

    This is a map-side filter, so it needs no shuffle regardless of how many rows are dropped.
    """
    return require_columns(docs, ["text"], "documents").filter(
        _score(docs.sparkSession, model, neighbours) >= min_score
    )
