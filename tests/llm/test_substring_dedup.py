"""Tests for content-defined chunking and cross-document substring deduplication."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgauge.errors import InvalidInputError
from reelgauge.llm import queries
from reelgauge.llm.substring_dedup import (
    GEAR,
    GEAR_SHIFT,
    ChunkingConfig,
    gear_hashes,
    remove_shared_passages,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
)

WORDS = st.text("abé", min_size=1, max_size=3)


def chunk_digests(text: str) -> set[int]:
    return set(ChunkingConfig().runs(text.encode())[:, 2])


def word_ngrams(text: str, length: int) -> set[tuple[str, ...]]:
    words = text.split()
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


@given(st.binary(max_size=60))
def test_gear_hashes_match_bytewise_rolling_hash(data):
    expected_hashes = [0]
    for byte in data:
        expected_hashes.append(
            ((expected_hashes[-1] << GEAR_SHIFT) + int(GEAR[byte])) % 2**32
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected_hashes[1:]


def test_insertion_changes_only_nearby_chunk_boundaries():
    prefix, suffix = prose(300, 1), prose(300, 2)
    original = f"{prefix} {suffix}".encode()
    edited = f"{prefix} something new {suffix}".encode()
    chunks = []
    for text in (original, edited):
        word_offsets, byte_offsets = ChunkingConfig().cuts(text)
        assert (
            1 < len(set(np.diff(word_offsets)))
            and np.diff(word_offsets).max() <= ChunkingConfig.max_chunk_words
        )
        chunks.append(
            {text[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])}
        )
    assert len(chunks[0] - chunks[1]) <= 5 < len(chunks[0]) / 10


@given(
    st.lists(WORDS, min_size=50, max_size=50),
    st.lists(st.lists(WORDS, max_size=25), min_size=4, max_size=4),
)
@settings(deadline=None)
def test_shared_fifty_word_passage_produces_common_digest(passage, contexts):
    first, second = (
        " ".join([*prefix, *passage, *suffix])
        for prefix, suffix in (contexts[:2], contexts[2:])
    )
    assert chunk_digests(first) & chunk_digests(second)


def test_text_without_spaces_is_chunked_at_character_boundaries():
    passage = prose(150, 3, "山 川 日 月 木 火 水").replace(" ", "")
    assert chunk_digests(f"甲乙{passage}") & chunk_digests(f"丙{passage}丁")


def test_removes_shared_passage_from_all_but_first_document(spark):
    passage = prose(80, 0)
    short_passage = prose(20, 1)
    texts = [
        f"{prose(40, 2 * n + 2)} {short_passage if n % 3 else passage} {prose(40, 2 * n + 3)}"
        for n in range(90)
    ]
    deduplicated = remove_shared_passages(
        with_clashing_columns(documents(spark, texts)).repartition(4)
    )
    for (
        doc_id,
        shares_passage,
        removed_spans,
        n_removed_bytes,
        remaining_text,
    ), text in zip(collect_sorted_tuples(deduplicated), texts, strict=True):
        assert shares_passage == (passage in text)
        if doc_id and shares_passage:
            [(start, end)] = removed_spans
            data = text.encode()
            assert (remaining_text.encode(), n_removed_bytes) == (
                data[:start] + data[end:],
                end - start,
            )
            assert data[start:end].decode() in texts[0]
            assert len(data[start:end].split()) >= 40
        else:
            assert (removed_spans, n_removed_bytes, remaining_text) == ([], 0, text)


def test_handles_edge_case_rows(spark):
    long_text = prose(60_000, 1)
    duplicate_text = prose(60, 2)
    self_repeating_text = f"{prose(60, 3)} " * 3
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, duplicate_text),
        (6, self_repeating_text),
    ]
    assert collect_sorted_tuples(
        remove_shared_passages(table(spark, rows)), "doc_id", "shares_passage", "text"
    ) == [
        (None, False, duplicate_text),
        (1, False, ""),
        (2, False, ""),
        (3, True, long_text),
        (4, True, ""),
        (5, False, duplicate_text),
        (5, False, duplicate_text),
        (6, False, self_repeating_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_shared_passages(documents(spark, [])).isEmpty()


def test_rejects_passage_length_too_short_for_chunk_size():
    with pytest.raises(InvalidInputError, match="do not suit"):
        ChunkingConfig(passage_words=20)


@pytest.mark.usefixtures("as_in_production")
def test_query_removes_long_duplicates_and_preserves_unique_text(spark, tiny):
    texts = run_corpus_sql("SELECT text FROM documents ORDER BY doc_id", tiny)[
        "text"
    ].to_pylist()
    seen_long_ngrams = set()
    seen_short_ngrams = set()
    n_modified_docs = 0
    for text, (_, n_removed_bytes) in zip(
        texts,
        collect_sorted_tuples(
            queries.substring_dedup(spark, tiny), "doc_id", "n_removed_bytes"
        ),
    ):
        # Passages are compared byte by byte, so a line break counts as part of the word before it.
        long_ngrams = word_ngrams(text.replace("\n", "¶ "), 50)
        short_ngrams = word_ngrams(text, ChunkingConfig().run_words)
        assert (
            bool(long_ngrams & seen_long_ngrams)
            <= bool(n_removed_bytes)
            <= bool(short_ngrams & seen_short_ngrams)
        )
        seen_long_ngrams |= long_ngrams
        seen_short_ngrams |= short_ngrams
        n_modified_docs += bool(n_removed_bytes)
    assert 0 < n_modified_docs < len(texts) / 2
