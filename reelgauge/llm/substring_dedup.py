"""Deduplicate passages shared across documents using content-defined chunking.

A rolling gear hash is computed over each text. In every sliding window of a few words, the word start with
the minimum hash becomes a chunk boundary. Boundaries depend only on nearby text, so an insertion does not
affect distant ones. Unlike bit-mask chunking, chunk size is bounded, so every long passage contains a boundary.

Chunks are deduplicated by digest. Short phrases recur by chance in a large corpus, so each digest covers
a run of consecutive chunks: the longest run that a shared passage is guaranteed to contain.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from reelgauge.errors import InvalidInputError
from reelgauge.llm.batches import concatenated_ranges, map_batches
from reelgauge.llm.joins import join_by_id
from reelgauge.llm.text import select_text_columns
from reelgauge.scratch import materialize

# One random 32-bit number per byte value.
GEAR = np.array([xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32)
GEAR_SHIFT = 2
_GEAR_WINDOW_BYTES = 32 // GEAR_SHIFT

# After this many bytes without whitespace (e.g. in Chinese text), each character counts as a word.
_MAX_WORD_BYTES = 48

_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR[byte]`` at each byte, vectorised by recursive doubling."""
    hashes, window_bytes = GEAR[data], 1
    while window_bytes < _GEAR_WINDOW_BYTES:
        hashes[window_bytes:] += hashes[:-window_bytes] << (GEAR_SHIFT * window_bytes)
        window_bytes *= 2
    return hashes


def _word_bounds(data: np.ndarray) -> np.ndarray:
    """Return the word start offsets (from 0), then the end offset. Words include their trailing whitespace."""
    is_space = _IS_SPACE[data]
    bounds = np.concatenate(
        [[0], np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1, [len(data)]]
    )
    overflow_lengths = np.maximum(np.diff(bounds) - _MAX_WORD_BYTES, 0)
    if not overflow_lengths.any():
        return bounds
    overflow_offsets = concatenated_ranges(
        bounds[:-1] + _MAX_WORD_BYTES, overflow_lengths
    )
    is_char_start = data[overflow_offsets] & 0xC0 != 0x80
    return np.union1d(
        bounds, overflow_offsets[is_char_start & ~is_space[overflow_offsets]]
    )


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings to detect every shared passage of ``passage_words`` words, with chunks of up to ``max_chunk_words``."""

    passage_words: int = 50
    max_chunk_words: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.max_chunk_words <= self.run_words:
            raise InvalidInputError(f"{self}: the chunks do not suit the passages")

    @property
    def run_words(self) -> int:
        """The number of words in a passage that are chunked identically regardless of the surrounding text.

        This excludes one hash window, plus one chunk at each end.
        """
        return (
            self.passage_words - 2 * self.max_chunk_words - _GEAR_WINDOW_BYTES // 2 + 1
        )

    def cuts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk boundaries, including the text's start and end, as word offsets and byte offsets."""
        data = np.frombuffer(text, np.uint8)
        bounds = _word_bounds(data)
        is_boundary = np.zeros(len(bounds), bool)
        is_boundary[[0, -1]] = True
        if len(bounds) - 2 >= self.max_chunk_words:
            windows = sliding_window_view(
                gear_hashes(data)[bounds[1:-1] - 1], self.max_chunk_words
            )
            is_boundary[1 + np.arange(len(windows)) + windows.argmin(axis=1)] = True
        return np.flatnonzero(is_boundary), bounds[is_boundary]

    def runs(self, text: bytes) -> np.ndarray:
        """Return (start, end, digest) for the shortest run of chunks covering ``run_words`` from each boundary."""
        word_offsets, byte_offsets = self.cuts(text)
        end_indices = np.searchsorted(word_offsets, word_offsets + self.run_words)
        spans = list(
            zip(
                byte_offsets.tolist(),
                byte_offsets[end_indices[end_indices < len(word_offsets)]].tolist(),
            )
        )
        if spans and spans[-1][1] < len(text):
            spans.append((spans[-1][0], len(text)))
        rows = [
            (start, end, xxh3_64_intdigest(text[start:end])) for start, end in spans
        ]
        return np.array(rows, np.uint64).reshape(-1, 3).view(np.int64)


def _digest_batch(batch: pa.RecordBatch, chunking: ChunkingConfig) -> pa.RecordBatch:
    """Hash a batch's runs and flag those also in another of its documents (``shared``) or a lower id (``outranked``)."""
    runs = [chunking.runs(text) for text in batch["text"].cast(pa.binary()).to_pylist()]
    doc_ids = np.repeat(
        batch["doc_id"].to_numpy(), [len(doc_runs) for doc_runs in runs]
    )
    start, end, digest = np.concatenate(runs).T
    _, first_indices, group_ids = np.unique(
        digest, return_index=True, return_inverse=True
    )
    min_doc_ids = doc_ids[first_indices]
    max_doc_ids = doc_ids[first_indices]
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    np.maximum.at(max_doc_ids, group_ids, doc_ids)
    return pa.record_batch(
        {
            "digest": digest,
            "length": (end - start).astype(np.int32),
            "start": start.astype(np.int32),
            "doc_id": doc_ids,
            "shared": (min_doc_ids != max_doc_ids)[group_ids],
            "outranked": doc_ids > min_doc_ids[group_ids],
        }
    )


def find_shared_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, the UTF-8 byte range [``start``, ``end``) and ``is_copy`` for each shared passage.

    A passage is a copy in every document except the one with the lowest id. Overlapping passages with
    the same ``is_copy`` value are merged.
    """
    runs = map_batches(
        select_text_columns(docs).filter("doc_id IS NOT NULL"),
        partial(_digest_batch, chunking=chunking),
        "digest long, length int, start int, doc_id long, shared boolean, outranked boolean",
    )
    # For each digest, only one document per batch is compared globally. Known duplicates are salted with
    # their ids to avoid skew: a passage shared by a third of the corpus would otherwise go to one task.
    digest_window = Window.partitionBy(
        "digest", "length", F.when(F.col("outranked"), F.col("doc_id"))
    )
    min_doc_id = F.min("doc_id").over(digest_window)
    max_doc_id = F.max("doc_id").over(digest_window)
    shared_runs = runs.select(
        "doc_id",
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        (F.col("shared") | (min_doc_id != max_doc_id)).alias("shared"),
        (F.col("outranked") | (F.col("doc_id") > min_doc_id)).alias("is_copy"),
    ).filter("shared")

    doc_window = Window.partitionBy("doc_id", "is_copy").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        shared_runs.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "is_copy", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end", "is_copy")
    )


def remove_shared_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``shares_passage``, ``removed`` spans, ``n_removed_bytes`` and deduplicated ``text``.

    Detects every passage of ``passage_words`` words shared by two documents, and none shorter than
    ``run_words``. The document with the lowest id keeps the passage. In the others, only chunks fully
    inside it are removed, so a few words remain at each end. Long texts are not truncated, and null texts
    become empty strings. Text repeated only within one document is kept, duplicate rows get the same
    result, and rows with a null id are not deduplicated. Empty input gives empty output.
    """
    duplicate_spans = materialize(
        find_shared_passages(docs, chunking)
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, end)) FILTER (WHERE is_copy))"
            ).alias("copies")
        )
    )
    retained_segments_sql = """zip_with(
        array_prepend(copies.end, 0), array_append(copies.start, octet_length(text)),
        (start, end) -> string(substring(binary(text), start + 1, end - start)))"""
    return join_by_id(
        select_text_columns(docs), duplicate_spans, "left", weight="1 + size(copies)"
    ).selectExpr(
        "doc_id",
        "copies IS NOT NULL AS shares_passage",
        "coalesce(copies, array()) AS removed",
        "coalesce(aggregate(copies, 0L, (total, span) -> total + span.end - span.start), 0) AS n_removed_bytes",
        f"if(size(copies) > 0, concat_ws('', {retained_segments_sql}), text) AS text",
    )
