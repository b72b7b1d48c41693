"""Shuffle a corpus into shards in two passes, using only built-in Spark functions.

The first pass assigns records to buckets by a seeded hash, using enough buckets for each to fit in a
task's memory. The second loads each bucket and applies a Fisher-Yates shuffle to it. Concatenating
the buckets gives a uniform random permutation of the corpus, which is split into equal shards.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.errors import InvalidInputError
from reelgauge.operators.ordering import with_cumulative_weight
from reelgauge.scratch import materialize, staged
from reelgauge.sources.filesystem import escape_glob

BUCKET_BYTES = 32 * 1024 * 1024

# Memory overhead per record, on top of its values.
_RECORD_OVERHEAD_BYTES = 256

# Duplicates of a row are numbered in chunks of this size, so the chunks can be spread across tasks.
_REPEATS_PER_RUN = 4096

# The default JSON format drops microseconds, so rows that differ only at that precision would share a digest.
_EXACT_JSON = {
    "timeZone": "UTC",
    **dict.fromkeys(("timestampFormat", "timestampNTZFormat"), "G y-M-d H:m:s.SSSSSS"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark could otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), body)[0]


def fisher_yates(swap_indices: Column) -> Column:
    """Return the array ``0..n-1`` after swapping ``a[i]`` with ``a[swap_indices[i]]`` for ``i`` from ``n-1`` to 0.

    ``swap_indices[i]`` must be in ``[0, i]``. Spark arrays are immutable, and copying on every swap would
    cost O(n^2). Instead, each final value is traced to its origin in O(n log n): step ``i`` reads the value
    written by the most recent step with the same swap index, and each step writes the value that was at
    its own index.
    """

    def make_swap(position: Column, step: Column) -> Column:
        return F.struct(position.cast("int").alias("place"), step.alias("step"))

    def with_previous_step(swaps: Column) -> Column:
        def link_previous(swap: Column, index: Column) -> Column:
            neighbour = F.get(swaps, index + 1)
            previous_step = F.when(
                neighbour["place"] == swap["place"], neighbour["step"]
            )
            return F.struct(
                swap["step"].alias("step"),
                swap["place"].alias("place"),
                previous_step.alias("earlier"),
            )

        return F.transform(swaps, link_previous)

    def resolve_swaps(swap_indices: Column, swaps: Column) -> Column:
        own_index_reads = F.filter(swaps, lambda swap: swap["place"] == swap["step"])
        parents = F.transform(
            own_index_reads, lambda swap: F.coalesce(swap["earlier"], swap["step"])
        )
        doubling_rounds = F.sequence(
            F.lit(0), F.floor(F.log2(F.size(swap_indices) + 1))
        )
        origins = F.aggregate(
            doubling_rounds,
            parents,
            lambda acc, _: F.transform(acc, lambda parent: acc[parent]),
        )
        target_reads = F.sort_array(
            F.filter(swaps, lambda swap: swap["place"] == swap_indices[swap["step"]])
        )
        return _let(
            origins,
            lambda origin_by_step: F.transform(
                target_reads,
                lambda swap: F.coalesce(origin_by_step[swap["earlier"]], swap["place"]),
            ),
        )

    def shuffle(swap_indices: Column) -> Column:
        # Each step reads two positions: its swap index and its own index.
        reads = F.concat(
            F.filter(
                F.transform(swap_indices, make_swap),
                lambda swap: swap["place"] != swap["step"],
            ),
            F.transform(swap_indices, lambda _, step: make_swap(step, step)),
        )
        return _let(
            _let(F.sort_array(reads), with_previous_step),
            lambda swaps: resolve_swaps(swap_indices, swaps),
        )

    return _let(swap_indices, shuffle)


def _with_size_and_digest(df: DataFrame) -> DataFrame:
    """Pack each row into a ``record`` struct, with its estimated ``bytes`` and a 128-bit ``digest`` of its values."""
    records = df.select(F.struct("*").alias("record"))
    return records.withColumn("json", F.to_json("record", _EXACT_JSON)).selectExpr(
        "record",
        "struct(xxhash64(json), xxhash64(1, json)) AS digest",
        f"octet_length(json) + {_RECORD_OVERHEAD_BYTES} AS bytes",
    )


def _count_duplicates(records: DataFrame) -> DataFrame:
    """Count each distinct record. Spark cannot compare variants, so records with them are grouped by digest only."""
    if '"variant"' in records.schema.json():
        return records.groupBy("digest").agg(
            F.first("record").alias("record"), F.count("*").alias("count")
        )
    return records.groupBy("digest", "record").count()


def _explode_duplicates(counts: DataFrame, max_count: int) -> DataFrame:
    """Explode each row into ``count`` copies, each with a ``repeat`` index so they are bucketed independently."""
    chunks = counts.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {_REPEATS_PER_RUN})) AS first"
    )
    if max_count > _REPEATS_PER_RUN:
        chunks = chunks.repartition("digest", "first")
    return chunks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_REPEATS_PER_RUN}, count) - 1)) AS repeat",
    )


def _assign_buckets(records: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    shuffle_key = F.xxhash64(F.lit(seed), "digest", "repeat")
    return records.withColumns(
        {
            "ticket": shuffle_key,
            "bucket": F.pmod(shuffle_key, F.lit(n_buckets)).cast("int"),
        }
    )


def _compute_bucket_offsets(bucketed: DataFrame, n_buckets: int) -> DataFrame:
    """Materialize each ``bucket`` with its ``start`` offset, the number of records in all preceding buckets."""
    sizes = (
        bucketed.groupBy("bucket")
        .count()
        .selectExpr(
            "0 AS corpus",
            f"bucket div {math.isqrt(n_buckets)} AS slice",
            "bucket",
            "count AS weight",
        )
    )
    with staged(sizes) as staged_sizes:
        return materialize(
            with_cumulative_weight(staged_sizes, ["corpus"], "bucket").selectExpr(
                "bucket", "below AS start"
            )
        )


def _shuffle_buckets(
    bucketed: DataFrame, offsets: DataFrame, n_buckets: int, seed: int
) -> DataFrame:
    """Shuffle one bucket per task and return each ``record`` with its global position, ``place``.

    The bucket count grows with the corpus, so the offsets are unioned with the records rather than broadcast.
    """
    # Input order is nondeterministic. Sort first so that a retried task produces the same permutation.
    comparator = "(a, b) -> CASE WHEN a.ticket < b.ticket THEN -1 WHEN a.ticket > b.ticket THEN 1 ELSE 0 END"
    collect_sql = "collect_list(struct(ticket, record)) FILTER (WHERE start IS NULL)"
    partitioned = bucketed.unionByName(
        offsets, allowMissingColumns=True
    ).repartitionById(n_buckets, "bucket")
    buckets = partitioned.groupBy("bucket").agg(
        F.max("start").alias("start"),
        F.expr(f"array_sort({collect_sql}, {comparator}).record").alias("records"),
    )

    def permute(records: Column) -> Column:
        swap_indices = F.transform(
            records,
            lambda _, step: F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1),
        )
        return F.transform(fisher_yates(swap_indices), lambda index: records[index])

    shuffled = buckets.select(
        "start", F.posexplode(_let(F.col("records"), permute)).alias("index", "record")
    )
    return shuffled.selectExpr("record", "start + index AS place")


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows and add ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Shard sizes differ by at most one row. The order depends on the data, ``seed`` and ``bucket_bytes``,
    but not on partitioning. Nulls and empty texts are preserved, a very long text only makes its
    bucket larger, and each duplicate row gets its own slot. Existing ``shard`` and ``slot`` columns
    are replaced. Empty input returns an empty result.

    Sizing the buckets takes an extra scan of the input, so materialize it first if it is expensive to compute.
    """
    if n_shards < 1:
        raise InvalidInputError(f"n_shards must be at least 1, not {n_shards}")
    records = _with_size_and_digest(df.drop("shard", "slot"))
    with staged(
        records.groupBy("digest").agg(
            F.count("*").alias("count"), F.sum("bytes").alias("bytes")
        )
    ) as stats:
        n_rows, n_bytes, max_count = (
            stats.agg(F.sum("count"), F.sum("bytes"), F.max("count")).fillna(0).first()
        )
        n_buckets = max(math.ceil(n_bytes / bucket_bytes), n_shards)
        offsets = _compute_bucket_offsets(
            _assign_buckets(_explode_duplicates(stats, max_count), n_buckets, seed),
            n_buckets,
        )

    counts = (
        _count_duplicates(records)
        if max_count > 1
        else records.withColumn("count", F.lit(1))
    )
    return (
        _shuffle_buckets(
            _assign_buckets(_explode_duplicates(counts, max_count), n_buckets, seed),
            offsets,
            n_buckets,
            seed,
        )
        .withColumn("shard", F.expr(f"int(place * {n_shards} div {max(n_rows, 1)})"))
        .selectExpr(
            "record.*",
            "shard",
            f"place - (shard * {n_rows}L + {n_shards - 1}) div {n_shards} AS slot",
        )
    )


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to the new directory ``path``, partitioned by shard, and read it back.

    Each file holds a sorted, contiguous range of slots, and a shard's file names also sort in slot order.
    """
    shards = shuffle_into_shards(df, n_shards, seed, bucket_bytes)
    shards.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return df.sparkSession.read.schema(shards.schema).parquet(escape_glob(path))
