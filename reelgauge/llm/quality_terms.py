"""Feature extraction for the quality classifier: words, word shapes, lengths and repetition.

Structure identifies low-quality text more often than vocabulary does, so it has its own feature groups.
Groups with unbounded cardinality use feature hashing, so no word is out of vocabulary.
"""

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelgauge.llm.batches import flatten_to_bytes, split_words


class FeatureGroup(NamedTuple):
    """A feature group's number of slots and the L2 norm to which its subvector is scaled."""

    slots: int
    weight: float


FEATURE_GROUPS = {
    "word": FeatureGroup(1536, 0.5),
    "word_shape": FeatureGroup(448, 1.0),
    "word_length": FeatureGroup(28, 0.7),
    "repetition": FeatureGroup(4, 1.0),
    "text_length": FeatureGroup(32, 0.3),
}

_GROUP_OFFSETS = list(
    accumulate((group.slots for group in FEATURE_GROUPS.values()), initial=0)
)
N_TERMS = _GROUP_OFFSETS[-1]


def _classify_byte(byte: bytes) -> bytes:
    """Map uppercase to ``A``, digits to ``0``, and lowercase or non-ASCII to ``a``. Other bytes are unchanged."""
    if byte.isupper():
        return b"A"
    if byte.isdigit():
        return b"0"
    return b"a" if byte.islower() or not byte.isascii() else byte


_BYTE_CLASSES = np.array([ord(_classify_byte(bytes([value]))) for value in range(256)])


def _encode_word_shapes(words: pa.StringArray) -> np.ndarray:
    """Pack the classes of each word's first two and last two bytes into an integer."""
    data, offsets = flatten_to_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    positions = np.column_stack(
        [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
    )
    return _BYTE_CLASSES[data[positions]] @ 256 ** np.arange(4)


def _classify_repetition(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Classify each word within its text: 0 = new, 1 = repeated word, 2 = repeated bigram, 3 = consecutive repeat."""
    token_ids, _ = pd.factorize(rows << 32 | codes)
    previous_ids = np.where(np.diff(rows, prepend=-1) == 0, np.roll(token_ids, 1), -1)
    is_repeated_word = pd.Index(token_ids).duplicated()
    is_repeated_bigram = pd.Index(previous_ids << 32 | token_ids).duplicated()
    return np.select(
        [previous_ids == token_ids, is_repeated_bigram, is_repeated_word], [3, 2, 1], 0
    )


def count_terms(texts: pa.StringArray) -> np.ndarray:
    """Return a term count matrix with one row per text and ``N_TERMS`` columns."""
    vocabulary, codes, rows = split_words(texts)
    n_texts = len(texts)

    def hash_features(values: np.ndarray, group_name: str) -> np.ndarray:
        return (
            pd.util.hash_array(values, categorize=False)
            % FEATURE_GROUPS[group_name].slots
        ).astype(np.int64)

    terms = {
        "word": (
            rows,
            hash_features(
                pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False), "word"
            )[codes],
        ),
        "word_shape": (
            rows,
            hash_features(_encode_word_shapes(vocabulary), "word_shape")[codes],
        ),
        "word_length": (rows, pc.utf8_length(vocabulary).to_numpy()[codes]),
        "repetition": (rows, _classify_repetition(codes, rows)),
        "text_length": (
            np.arange(n_texts),
            np.frexp(np.bincount(rows, minlength=n_texts))[1],
        ),
    }
    group_counts = []
    for name, (slots, _) in FEATURE_GROUPS.items():
        text_indices, values = terms[name]
        flat_indices = text_indices * slots + np.minimum(values, slots - 1)
        group_counts.append(
            np.bincount(flat_indices, minlength=n_texts * slots).reshape(n_texts, slots)
        )
    return np.hstack(group_counts, dtype=np.float32)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def term_vectors(texts: pa.StringArray, idf: np.ndarray) -> np.ndarray:
    """Return TF-IDF vectors using square-root term frequency, with each feature group normalized to its weight."""
    subvectors = np.hsplit(np.sqrt(count_terms(texts)) * idf, _GROUP_OFFSETS[1:-1])
    return np.hstack(
        [
            normalize_rows(part) * group.weight
            for part, group in zip(subvectors, FEATURE_GROUPS.values())
        ]
    )
