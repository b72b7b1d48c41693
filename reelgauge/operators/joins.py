"""Joins that keep tasks balanced when the join key is skewed.

The statistics collected here only select a join strategy. Every strategy returns the same rows as a plain join.
"""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.sources.inputs import create_small_dataframe

ROWS_PER_TASK = 250_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Only this many of the largest keys are salted. Any other key accounts for under 0.1% of the
# join's work, and is joined in full without salting.
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key with ROWS_PER_TASK rows when estimating key counts.
_SIGHTINGS = 100

_WORK = "double(n_left) * n_right"
_PIECES = ("_left_pieces", "_right_pieces")
_SALTS = ("_left_salt", "_right_salt")


class HotKey(NamedTuple):
    """A join key that is too large for one task, with the number of salt buckets for each side."""

    key: tuple
    left_pieces: int
    right_pieces: int


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_hot() -> Column:
    """Return whether a key's join output, ``n_left * n_right`` rows, exceeds ``ROWS_PER_TASK``."""
    return F.expr(_WORK) > ROWS_PER_TASK


def select_hot_keys(key_counts: DataFrame) -> list[HotKey]:
    """Collect the hot keys from ``key_counts``, whose columns are the join keys, then ``n_left`` and ``n_right``."""
    max_salt_pairs = 8 * _shuffle_partitions(key_counts)
    hot_keys = []
    for *key, n_left, n_right in (
        key_counts.filter(is_hot()).orderBy(F.expr(_WORK).desc()).take(MAX_HOT_KEYS)
    ):
        n_salt_pairs = min(math.ceil(n_left * n_right / ROWS_PER_TASK), max_salt_pairs)
        # For a given number of salt pairs, this left/right split minimizes row replication.
        left_buckets = min(
            max(round(math.sqrt(n_salt_pairs * n_left / n_right)), 1), n_salt_pairs
        )
        hot_keys.append(
            HotKey(tuple(key), left_buckets, math.ceil(n_salt_pairs / left_buckets))
        )
    return hot_keys


def find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[HotKey]:
    """Find the hot keys of a many-to-many join from exact counts. Only the key columns are read."""
    tagged_keys = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    key_counts = (
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(
            F.expr("greatest(count_if(is_left), 1) AS n_left"),
            F.expr("greatest(count_if(NOT is_left), 1) AS n_right"),
        )
    )
    return select_hot_keys(key_counts)


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[HotKey]:
    """Estimate the hot keys of a lookup join from a sample, which keeps the shuffle minimal."""
    fraction = min(_SIGHTINGS / ROWS_PER_TASK, 1.0)
    sample_counts = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .dropna()
        .groupBy(*keys)
        .count()
    )
    return select_hot_keys(
        sample_counts.selectExpr(
            *keys, f"count / {fraction}D AS n_left", "1 AS n_right"
        )
    )


def _build_salt_counts(
    df: DataFrame, keys: list[str], hot_keys: list[HotKey]
) -> DataFrame:
    """Build a broadcast table of salt bucket counts per hot key. It has at most ``MAX_HOT_KEYS`` rows."""
    schema = df.selectExpr(*keys, *(f"1L AS {name}" for name in _PIECES)).schema
    return F.broadcast(
        create_small_dataframe(
            df.sparkSession, [(*key, *counts) for key, *counts in hot_keys], schema
        )
    )


def _salt_and_replicate(
    df: DataFrame, salt_counts: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row one salt for its ``side``, and replicate it for every salt of ``other_side``.

    Keys that are not hot have one salt bucket per side. Rows with a null key cannot match and are dropped.
    """
    hot_row = F.when(F.col(f"_{side}_pieces") > 1, F.struct(*df.columns))
    return (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .join(salt_counts, keys, "left")
        .fillna(1, list(_PIECES))
        # Sort first so that salts are deterministic if a lost partition is recomputed.
        .sortWithinPartitions(F.xxhash64(hot_row), hot_row)
        .withColumn(
            f"_{side}_salt", F.expr(f"monotonically_increasing_id() % _{side}_pieces")
        )
        .withColumn(
            f"_{other_side}_salt",
            F.expr(f"explode(sequence(0L, _{other_side}_pieces - 1))"),
        )
        .drop(*_PIECES)
        .repartition(_shuffle_partitions(df), *keys, *_SALTS)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: list[HotKey] | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a many-to-many inner equi-join, salting the hot keys.

    A hot key's rows are split into salt buckets on each side, and every pair of left and right
    buckets is joined separately. Unlike AQE skew handling, which looks at input bytes, this also
    catches a key whose few input rows multiply into a huge output. Each side is read once. If there
    are hot keys, all columns are shuffled, so select only the required ones beforehand.

    If ``may_broadcast`` is false, both sides are shuffled regardless of Spark's size estimates.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(left, right, keys) if hot_keys is None else hot_keys
    salt_cols = _SALTS if hot_keys else ()
    if hot_keys:
        salt_counts = _build_salt_counts(left, keys, hot_keys)
        left = _salt_and_replicate(left, salt_counts, keys, "left", "right")
        right = _salt_and_replicate(right, salt_counts, keys, "right", "left")
    return left.join(
        right if may_broadcast else right.hint("merge"), [*keys, *salt_cols]
    ).drop(*salt_cols)


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a lookup table of any size that has only a few rows per key."""
    return salted_join(df, lookup, keys, estimate_hot_keys(df, keys))


def salt_for_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_expr: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join key to both sides of an outer or anti join with one ``lookup`` row per key.

    Rows with a hot or null key are distributed across tasks by ``salt_expr``, a deterministic number per row.
    """
    salt_counts = _build_salt_counts(df, keys, estimate_hot_keys(df, keys))
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted = (
        df.withColumn("_salt", salt_expr)
        .join(salt_counts, keys, "left")
        .withColumn(
            "_salt",
            F.expr(
                f"if({has_null_key}, _salt, pmod(_salt, coalesce(_left_pieces, 1)))"
            ),
        )
    )
    replicated_lookup = lookup.join(salt_counts, keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0L, coalesce(_left_pieces, 1) - 1))")
    )
    return salted.drop(*_PIECES), replicated_lookup.drop(*_PIECES)


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join a stored or cached dimension, using a broadcast join if it fits and a salted join otherwise."""
    if _fits_broadcast(dimension):
        return df.join(F.broadcast(dimension), list(keys))
    return join_lookup(df, dimension, keys)


def prefilter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop unmatched rows ahead of an inner join with ``other``, using a broadcast semi join to avoid a shuffle.

    If the keys of ``other`` are too large to broadcast, ``df`` is returned unchanged.
    """
    other_keys = other.select(*keys)
    return (
        df.join(F.broadcast(other_keys), list(keys), "left_semi")
        if _fits_broadcast(other_keys)
        else df
    )


def value_range(df: DataFrame, column: Column | str) -> tuple[Any, Any]:
    """Return the minimum and maximum of a column.

    Filtering the other side of a join on these bounds lets a Parquet scan skip data that cannot match.
    """
    # Arrow preserves a timestamp's time zone, which ``collect`` would drop.
    bounds = (
        df.agg(F.min(column).alias("least"), F.max(column).alias("greatest"))
        .toArrow()
        .to_pylist()[0]
    )
    return bounds["least"], bounds["greatest"]


def sort_for_pruning(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort so that each output file covers a narrow range. A hot value spans several files."""
    return df.repartitionByRange(
        *columns, F.xxhash64(*df.columns)
    ).sortWithinPartitions(*columns)


def prefilter_with_pruning(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Apply ``prefilter`` plus a range filter that prunes sorted files outside the key range of ``other``."""
    return prefilter(
        df.filter(F.col(key).between(*value_range(other, key))), other, [key]
    )
