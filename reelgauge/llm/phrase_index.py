"""A distributed positional inverted index with phrase search.

The index is partitioned by document. Each task indexes a few megabytes of text at a time into a segment,
with one row per term holding that term's posting list. Building the index therefore needs no shuffle,
and even the most frequent term's posting list is bounded by the segment size.

A search reads only the posting lists of the query terms. Within each segment, it intersects a phrase's
posting lists from the rarest term to the most frequent, shifting each by the term's offset in the phrase.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.batches import (
    BATCH_BYTES,
    TokenizedBatch,
    bounded_slices,
    concatenated_ranges,
    unflatten_from_bytes,
    flatten_to_bytes,
    split_batches,
    split_words,
)
from reelgauge.llm.text import WORD_PATTERN, select_text_columns
from reelgauge.scratch import materialize
from reelgauge.session import ship_package
from reelgauge.sources.inputs import require_columns

# Approximate text size of a block of items. Blocks are broadcast and searched one at a time.
ITEM_BLOCK_BYTES = 4 * 1024 * 1024

# Approximate number of candidate positions a task checks per batch.
_CANDIDATE_BATCH_SIZE = 500_000

_INDEX_SCHEMA = "segment long, term string, gaps binary, documents array<struct<doc_id: long, n_words: long>>"

# Sentinel term for the row that lists a segment's documents. Real terms are never empty.
_DOCUMENT_LIST_TERM = ""

# Lowercases A-Z and replaces non-word bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)

# Packed 64-bit keys store the position in the low bits and the primary sort key in the high bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> TokenizedBatch:
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


def _index_partition(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << _POSITION_BITS
    columns = ["segment", "term", "gaps", "documents"]
    for segment_id, batch in enumerate(
        split_batches(batches, budget=segment_bytes), first_segment_id
    ):
        terms, term_ids, row_idx = _tokenize(batch["text"])
        lengths = pa.array(np.bincount(row_idx, minlength=batch.num_rows))
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], lengths], ["doc_id", "n_words"]
        )
        doc_list = pa.ListArray.from_arrays([0, batch.num_rows], documents)
        yield pa.record_batch(
            [[segment_id], [_DOCUMENT_LIST_TERM], [b""], doc_list], columns
        )

        positions = (
            np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
            & _POSITION_MASK
        )
        bounds = np.concatenate([[0], np.cumsum(np.bincount(term_ids))])
        gaps = np.diff(positions, prepend=0)
        gaps[bounds[:-1]] = positions[bounds[:-1]]
        posting_lists = unflatten_from_bytes(
            gaps.astype("<i4"), 4 * bounds, pa.binary()
        )
        yield pa.record_batch(
            [
                np.full(len(terms), segment_id),
                terms,
                posting_lists,
                pa.nulls(len(terms), doc_list.type),
            ],
            columns,
        )


def build_index(docs: DataFrame, segment_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build posting lists for every word in every document. Materialize the result before searching it.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Positions are
    relative to the ``segment`` and are delta-encoded in ``gaps`` as 32-bit integers.
    """
    ship_package(docs.sparkSession)
    return select_text_columns(docs).mapInArrow(
        partial(_index_partition, segment_bytes=segment_bytes), _INDEX_SCHEMA
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed row."""
    return index.select(F.inline("documents"))


class _Phrases(NamedTuple):
    """One row per query phrase: its item, terms and offsets. Short phrases are padded with their last term."""

    vocabulary: pa.StringArray
    item_ids: pa.Array
    items: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


def _extract_phrases(items: pa.Table, phrase_length: int) -> _Phrases:
    vocabulary, term_ids, row_idx = _tokenize(items["text"])
    lengths = np.bincount(row_idx, minlength=items.num_rows)
    n_phrases = np.where(lengths > 0, np.maximum(lengths - phrase_length + 1, 1), 0)
    item_idx = np.repeat(np.arange(items.num_rows), n_phrases)
    phrase_starts = concatenated_ranges(np.cumsum(lengths) - lengths, n_phrases)
    offsets = np.minimum(np.arange(phrase_length), lengths[item_idx, None] - 1).astype(
        np.int32
    )
    terms = term_ids[phrase_starts[:, None] + offsets].astype(np.int32)
    # Deduplicate phrases per item: repeats (e.g. in a table of zeros) would all match at the same positions.
    is_first = ~pd.DataFrame(terms).assign(item=item_idx).duplicated().to_numpy()
    return _Phrases(
        vocabulary,
        items["item_id"].combine_chunks(),
        item_idx[is_first],
        terms[is_first],
        offsets[is_first],
    )


class _Postings:
    """A segment's posting lists for a vocabulary, stored as one sorted array of packed (term, position) keys."""

    def __init__(self, segment: pa.Table, vocabulary: pa.StringArray) -> None:
        posting_lists = (
            segment["gaps"]
            .take(pc.index_in(vocabulary, segment["term"].combine_chunks()))
            .fill_null(b"")
        )
        data, bounds = flatten_to_bytes(posting_lists.combine_chunks())
        self._firsts = bounds[:-1] // 4
        self.sizes = np.diff(bounds) // 4
        prefix_sums = np.concatenate([[0], np.cumsum(data.view("<i4"), dtype=np.int64)])
        key_offsets = (np.arange(len(vocabulary)) << _POSITION_BITS) - prefix_sums[
            self._firsts
        ]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(key_offsets, self.sizes), np.iinfo(np.int64).max
        )

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return (
            self._keys[concatenated_ranges(self._firsts[terms], self.sizes[terms])]
            & _POSITION_MASK
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value above all positions if none."""
        base_keys = terms.astype(np.int64) << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + min_positions)]
            - base_keys
        )


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase indices and starts where every term occurs at its offset or up to ``slop`` positions later."""
    frequency_order = np.argsort(postings.sizes[terms], axis=1)
    terms = np.take_along_axis(terms, frequency_order, 1)
    offsets = np.take_along_axis(offsets, frequency_order, 1)
    phrase_idx = np.repeat(np.arange(len(terms)), postings.sizes[terms[:, 0]])
    candidate_starts = (postings.positions(terms[:, 0]) - offsets[phrase_idx, 0])[
        :, None
    ] - np.arange(slop + 1)
    candidates = np.unique(
        (phrase_idx[:, None] << _POSITION_BITS | candidate_starts)[
            candidate_starts >= 0
        ]
    )
    phrase_idx = candidates >> _POSITION_BITS
    start = candidates & _POSITION_MASK
    for rank in range(1, terms.shape[1]):
        expected_position = start + offsets[phrase_idx, rank]
        is_match = (
            postings.next_position(terms[phrase_idx, rank], expected_position)
            <= expected_position + slop
        )
        phrase_idx = phrase_idx[is_match]
        start = start[is_match]
    return phrase_idx, start


def _find_occurrences(
    postings: _Postings, terms: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase index, start and end of each in-order match with at most ``slop`` intervening words."""
    phrase_idx, start = _intersect_postings(postings, terms, offsets, slop)
    position = start
    for word_idx in range(terms.shape[1]):
        should_advance = (word_idx > 0) & (offsets[phrase_idx, word_idx] == word_idx)
        position = postings.next_position(
            terms[phrase_idx, word_idx], position + should_advance
        )
        is_match = position <= start + offsets[phrase_idx, word_idx] + slop * (
            offsets[phrase_idx, word_idx] > 0
        )
        phrase_idx = phrase_idx[is_match]
        start = start[is_match]
        position = position[is_match]
    return phrase_idx, start, position + 1


def _merge_overlaps(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_span = starts >= np.concatenate([[0], running_max_end[:-1]])
    return np.stack([starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]])


def _search_segment(segment: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    documents = segment["documents"].drop_null()[0].values
    lengths = documents.field("n_words").to_numpy()
    document_ends = np.cumsum(lengths)
    postings = _Postings(segment, phrases.vocabulary)
    min_frequencies = postings.sizes[phrases.terms].min(axis=1)
    candidate_phrases = np.flatnonzero(min_frequencies)

    spans = [np.empty((2, 0), np.int64)]
    for batch_slice in bounded_slices(
        min_frequencies[candidate_phrases] * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        batch = candidate_phrases[batch_slice]
        phrase_idx, start, end = _find_occurrences(
            postings, phrases.terms[batch], phrases.offsets[batch], slop
        )
        in_one_document = (
            end <= document_ends[np.searchsorted(document_ends, start, "right")]
        )
        is_exact = end - start == phrases.offsets[batch[phrase_idx], -1] + 1
        # Key spans by item and match type (near or exact), so only spans in the same group are merged.
        group_key = (2 * phrases.items[batch[phrase_idx]] + is_exact) << _POSITION_BITS
        spans.append(
            _merge_overlaps(
                (group_key + start)[in_one_document], (group_key + end)[in_one_document]
            )
        )

    merged_spans = _merge_overlaps(*np.concatenate(spans, axis=1))
    item_idx, is_exact = np.divmod(merged_spans[0] >> _POSITION_BITS, 2)
    doc_idx = np.searchsorted(document_ends, merged_spans[0] & _POSITION_MASK, "right")
    start, end = (merged_spans & _POSITION_MASK) - (document_ends - lengths)[doc_idx]
    return pa.table(
        {
            "doc_id": documents.field("doc_id").take(doc_idx),
            "item_id": phrases.item_ids.take(item_idx),
            "start": start,
            "end": end,
            "exact": is_exact.astype(bool),
        }
    )


def _search_block(
    index: DataFrame, items: DataFrame, phrase_length: int, slop: int
) -> DataFrame:
    """Search for one block of items, materializing the result so its broadcast can be freed before the next block."""
    spark = index.sparkSession
    phrases = _extract_phrases(items.toArrow(), phrase_length)
    query_terms = spark.createDataFrame(
        pa.table(
            {
                "term": pa.concat_arrays(
                    [phrases.vocabulary, pa.array([_DOCUMENT_LIST_TERM])]
                )
            }
        )
    )
    broadcast_phrases = spark.sparkContext.broadcast(phrases)
    schema = f"doc_id long, item_id {dict(items.dtypes)['item_id']}, start long, end long, exact boolean"
    segments = index.join(F.broadcast(query_terms), "term", "left_semi").groupBy(
        "segment"
    )
    try:
        return materialize(
            segments.applyInArrow(
                lambda segment: _search_segment(segment, broadcast_phrases.value, slop),
                schema,
            )
        )
    finally:
        broadcast_phrases.destroy()


def find_passages(
    index: DataFrame,
    items: DataFrame,
    phrase_length: int = 10,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Search a materialized index for ``phrase_length`` consecutive words of an item, or all words of a shorter item.

    ``items`` must have ``item_id`` and ``text``; items with no words never match. The result has ``doc_id``,
    ``item_id``, zero-based word offsets ``start`` and ``end`` (exclusive), and ``exact``. A non-exact match
    contains the phrase's words in order, with up to ``slop`` intervening words. Overlapping matches with
    the same item and match type are merged into one passage.
    """
    ship_package(index.sparkSession)
    items = require_columns(items, ["item_id", "text"], "items").select(
        "item_id", "text"
    )
    items = items.where("text IS NOT NULL").distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_results = [
        _search_block(index, items.where(block_id == i), phrase_length, slop)
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.union, block_results)
