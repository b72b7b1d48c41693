"""Near-duplicate detection with SimHash fingerprints, using a covering code to generate candidate pairs.

Fingerprints are bucketed by anchor, a codeword of a Hamming code. The covering radius is 1, so every bit
string is within one bit of an anchor, its home anchor. Each fingerprint is replicated to all anchors within
the covering radius plus the distance threshold, so it is compared with each near duplicate at that
duplicate's home anchor.

A single code over all 64 bits would replicate each fingerprint to roughly ten thousand anchors. Instead, the
bits are split into blocks so that near duplicates differ by at most one bit in at least one block, and each
block is covered separately. For a distance of 3, this gives at most 32 replicas spread over 2^27 anchors.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelgauge.errors import InvalidInputError
from reelgauge.llm.batches import map_batches
from reelgauge.llm.components import connected_components, spanning_edges
from reelgauge.llm.joins import Groups, join_by_id
from reelgauge.llm.text import select_text_columns
from reelgauge.scratch import materialize, staged
from reelgauge.session import ship_package

SHINGLE_SEED = 42

# Skewed anchors are split into cells with about this many rows on each side of the comparison.
CELL_ROWS = 512

# A task reduces its buffered edges to a spanning forest whenever the buffer reaches this size.
_EDGE_BUFFER_SIZE = 500_000


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    fingerprints = [
        _fingerprint(text, shingle_words)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "fingerprint": pa.array(fingerprints, pa.int64())}
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint``, the strict bitwise majority of the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    hash_batch = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_batches(
        select_text_columns(docs), hash_batch, "doc_id long, fingerprint long"
    )


def _flips_to_anchors(syndrome: int, length: int) -> list[int]:
    """Return the XOR masks of at most two bits that produce a Hamming codeword, nearest codeword first.

    Bit positions are 1-based, and a bit string's syndrome is the XOR of the positions of its set bits.
    """
    if not syndrome:
        return [0]
    pairs = [
        (bit, bit ^ syndrome) for bit in range(1, length + 1) if bit < bit ^ syndrome
    ]
    return [
        1 << (syndrome - 1),
        *(1 << (first - 1) | 1 << (second - 1) for first, second in pairs),
    ]


def replicate_to_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each row to the anchors of its ``fingerprint``, adding ``anchor`` and an ``at_home`` flag."""
    if not 0 <= max_distance < 64:
        raise InvalidInputError(
            f"max_distance must be from 0 to 63, not {max_distance}"
        )
    n_blocks = max_distance // 2 + 1
    n_parity_bits = (64 // n_blocks + 1).bit_length() - 1
    length = 2**n_parity_bits - 1
    parity_masks = [
        sum(1 << (bit - 1) for bit in range(1, length + 1) if bit >> i & 1)
        for i in range(n_parity_bits)
    ]
    syndrome_sql = " + ".join(
        f"bit_count(bits & {mask}L) % 2 * {2**i}" for i, mask in enumerate(parity_masks)
    )
    flips_sql = ", ".join(
        f"array({', '.join(f'{flip}L' for flip in _flips_to_anchors(value, length))})"
        for value in range(length + 1)
    )
    return (
        nodes.selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS block")
        .selectExpr(
            "*",
            f"shiftrightunsigned(fingerprint, int(block) * {length}) & {2**length - 1}L AS bits",
        )
        .selectExpr(
            "*", f"posexplode(array({flips_sql})[{syndrome_sql}]) AS (choice, flip)"
        )
        .selectExpr(
            *nodes.columns,
            f"shiftleft(block, {length}) | (bits ^ flip) AS anchor",
            "choice = 0 AS at_home",
        )
    )


def _build_comparison_cells(
    replicas: DataFrame, anchors: Groups, cell_rows: int
) -> DataFrame:
    """Split each anchor's candidate pairs into a salted grid, with every pair in exactly one cell.

    ``residents`` are the rows for which this is the home anchor; ``visitors`` are all of the anchor's rows.
    """

    def assign_salt(count_col: str) -> Column:
        return F.array(
            F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col(count_col) / cell_rows))
        )

    def list_salts(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.ceil(F.col(count_col) / cell_rows) - 1)

    is_home_side = F.col("resides")
    point = F.array("node", "fingerprint")
    return (
        anchors.attach(replicas, "node")
        .withColumn(
            "resides", F.expr("explode(if(at_home, array(true, false), array(false)))")
        )
        .withColumn(
            "row",
            F.explode(
                F.when(is_home_side, assign_salt("n_residents")).otherwise(
                    list_salts("n_residents")
                )
            ),
        )
        .withColumn(
            "column",
            F.explode(
                F.when(is_home_side, list_salts("n_members")).otherwise(
                    assign_salt("n_members")
                )
            ),
        )
        .groupBy("anchor", "row", "column")
        .agg(
            F.flatten(F.collect_list(F.when(is_home_side, point))).alias("residents"),
            F.flatten(F.collect_list(F.when(~is_home_side, point))).alias("visitors"),
        )
        .select("residents", "visitors")
    )


def _find_cell_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find the pairs within ``max_distance`` in each cell and yield spanning forest edges that connect them."""
    for batch in batches:
        edges, n_edges = [], 0
        for cell_number, cell in enumerate(
            zip(batch["residents"], batch["visitors"]), start=1
        ):
            home_points, candidates = (
                points.values.to_numpy().reshape(-1, 2) for points in cell
            )
            distances = np.bitwise_count(
                (home_points[:, 1, None] ^ candidates[:, 1]).view(np.uint64)
            )
            left, right = np.nonzero(distances <= max_distance)
            edges.append(np.column_stack([home_points[left, 0], candidates[right, 0]]))
            n_edges += len(left)
            if n_edges >= _EDGE_BUFFER_SIZE or cell_number == batch.num_rows:
                yield pa.record_batch(
                    list(spanning_edges(np.concatenate(edges)).T), ["a", "b"]
                )
                edges, n_edges = [], 0


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before they are replicated to the anchors.
    """
    ship_package(fingerprints.sparkSession)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n_members")
        )
    )
    replicas = replicate_to_anchors(
        nodes.filter("node IS NOT NULL").select("node", "fingerprint"), max_distance
    )
    anchor_sizes = replicas.groupBy("anchor").agg(
        F.count_if("at_home").alias("n_residents"), F.count("*").alias("n_members")
    )
    with staged(
        anchor_sizes.filter("n_residents > 0 AND n_members > 1")
    ) as candidate_anchors:
        cells = _build_comparison_cells(
            replicas, Groups(candidate_anchors, ["anchor"]), cell_rows
        )
        edges = cells.mapInArrow(
            partial(_find_cell_edges, max_distance=max_distance), "a long, b long"
        )
        components = connected_components(edges)
    labelled = materialize(
        nodes.join(components, "node", "left").selectExpr(
            "fingerprint", "n_members", "coalesce(component_id, node) AS component_id"
        )
    )
    return (
        Groups(labelled, ["fingerprint"])
        .attach(fingerprints, "doc_id")
        .select("doc_id", "fingerprint", "component_id")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``; no such pair is
    missed. Long texts are not truncated. Null and empty texts have fingerprint 0, which is matched like any
    other. Duplicate rows get the same result. A row with a null id adds no edges, and has a component only
    if a row with a non-null id shares its fingerprint. Empty input returns an empty result.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return join_by_id(
        docs,
        materialize(groups.filter("doc_id <> component_id").select("doc_id")),
        "left_anti",
    )
