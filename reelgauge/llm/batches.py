"""Work on Arrow batches of texts inside a task, in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelgauge.session import ship_package

BATCH_BYTES = 4 * 1024 * 1024

# A shorter text counts as this long, which bounds the rows of a batch as well as its bytes.
_MIN_ROW_BYTES = 2048


class TokenizedBatch(NamedTuple):
    """The words of a batch in reading order: for each, its index in ``vocabulary`` and the row it stands in."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    rows: np.ndarray


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cover a sequence with slices that, but for their last element, each cost less than ``budget``."""
    spent_before = np.cumsum(costs) - costs
    starts = np.flatnonzero(np.diff(spent_before // budget, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every start and length, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``budget`` bytes of ``column``. A row is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in bounded_slices(np.maximum(sizes, _MIN_ROW_BYTES), budget):
            yield batch[rows]
    # The worker outlives the task, and Arrow would keep what it has freed.
    pa.default_memory_pool().release_unused()


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    budget: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``function`` to all rows, one small batch at a time."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: map(function, split_batches(batches, column, budget)), schema
    )


def split_words(texts: pa.StringArray) -> TokenizedBatch:
    """Split texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    is_word = pc.not_equal(pieces, "")
    words = pieces.filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(lists).filter(is_word)
    return TokenizedBatch(
        words.dictionary, words.indices.to_numpy().astype(np.int64), rows.to_numpy()
    )


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and where each string starts, followed by where the last one ends."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_from_bytes(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of ``flat_bytes``, as strings or binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)
