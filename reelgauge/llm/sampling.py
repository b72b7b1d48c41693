"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.sources.inputs import collect_config_table

# Hash histogram bins per power of two. At this resolution a sample undershoots its limit by at most about 2%.
_TIERS_PER_DOUBLING = 32


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col(key).cast("string")) % n_folds == fold, F.lit(False)
    )


def bounded_sample(
    df: DataFrame, key: str, limit: int, per: str | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest id hashes, overall or for each value of ``per``.

    The threshold comes from a histogram of the hashes, so input rows are neither ranked nor shuffled and
    the sample is independent of partitioning. ``per`` must be a low-cardinality column. Rows with a null
    id or a null value in that column are excluded.
    """
    hash_bin = F.floor(
        F.log2(F.shiftrightunsigned(F.xxhash64(key), 1) + 1.0) * _TIERS_PER_DOUBLING
    )
    stratum = F.col(per) if per else F.lit(True)
    rows_with_id = df.filter(F.isnotnull(key))
    thresholds = (
        rows_with_id.select(stratum.alias("stratum"), hash_bin.alias("tier"))
        .dropna()
        .groupBy("stratum", "tier")
        .count()
        .withColumn(
            "up_to", F.sum("count").over(Window.partitionBy("stratum").orderBy("tier"))
        )
        .filter(F.col("up_to") <= limit)
        .groupBy("stratum")
        .max("tier")
    )
    map_args = [
        F.lit(value)
        for pair in collect_config_table(thresholds, f"values of {per}")
        for value in pair
    ]
    return rows_with_id.filter(
        hash_bin <= F.create_map(*map_args)[stratum] if map_args else F.lit(False)
    )
