"""Row numbers, running totals and quantiles that never sort a whole table or group in one task.

Each is computed in two phases: rows are sorted within slices in parallel, and each slice is then
offset by the total of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.scratch import materialize

_NUMBERING_SLICES = 512


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], n_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``slice``. Defaults to one slice per task.

    Boundaries are sampled from the data, so slices are of similar size even if values are unevenly
    distributed. Ties stay in one slice, so aggregate them first. The result is materialized because
    Spark would choose different boundaries on each evaluation.
    """
    partitioned = (
        df.repartitionByRange(n_slices, *order_by)
        if n_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def _number_sliced_rows(
    sliced: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    offsets = (
        sliced.groupBy("slice")
        .count()
        .selectExpr(
            f"explode(sequence(slice + 1, {_NUMBERING_SLICES})) AS slice", "count"
        )
        .groupBy("slice")
        .agg(F.sum("count").alias("_offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("slice").orderBy(*order_by))
    # Safe to broadcast: there is at most one offset per slice, regardless of table size.
    with_offsets = sliced.join(F.broadcast(offsets), "slice", "left")
    return with_offsets.withColumn(
        output_col, row_number + F.expr("coalesce(_offset, 0)")
    ).drop("slice", "_offset")


def with_surrogate_key(
    df: DataFrame, natural_key: Sequence[str], output_col: str
) -> DataFrame:
    """Assign surrogate keys 1..n in an arbitrary order that depends only on the unique ``natural_key``."""
    return _number_sliced_rows(
        df.withColumn(
            "slice", F.pmod(F.xxhash64(*natural_key), F.lit(_NUMBERING_SLICES))
        ),
        natural_key,
        output_col,
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number rows 1..n in the given order."""
    n_slices = min(_NUMBERING_SLICES, df.sparkSession.sparkContext.defaultParallelism)
    return _number_sliced_rows(
        assign_range_slices(df, order_by, n_slices), order_by, output_col
    )


def with_cumulative_weight(
    sliced: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative weights within each group, ordered by the non-null numbers in ``value_col``.

    The input must come from ``assign_range_slices(df, [*group_cols, value_col])`` and have no nulls
    in ``group_cols``. ``below`` is the weight of all smaller values, ``up_to`` also includes equal
    values, and ``total`` is the weight of the whole group.
    """
    group_sql = ", ".join(group_cols)
    offsets = (
        sliced.groupBy(*group_cols, "slice")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr(
            *group_cols,
            "slice",
            f"sum(weight) OVER (PARTITION BY {group_sql} ORDER BY slice) - weight AS _offset",
            f"sum(weight) OVER (PARTITION BY {group_sql}) AS total",
        )
    )
    within_slice = f"PARTITION BY {group_sql}, slice ORDER BY {value_col}"
    cumulative_weight = f"_offset + sum(weight) OVER ({within_slice})"
    return sliced.join(offsets, [*group_cols, "slice"]).selectExpr(
        "* EXCEPT (slice, _offset)",
        f"{cumulative_weight} - sum(weight) OVER ({within_slice} RANGE CURRENT ROW) AS below",
        f"{cumulative_weight} AS up_to",
    )


def weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the total weight (``n_values``) and the named weighted quantiles for each group.

    Each quantile is the smallest value whose cumulative weight reaches that fraction of the total.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        with_cumulative_weight(
            assign_range_slices(counts, [*group_cols, value_col]), group_cols, value_col
        )
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("n_values"),
            *(
                F.expr(
                    f"min({value_col}) FILTER (WHERE up_to >= {q} * total) AS {name}"
                )
                for name, q in quantiles.items()
            ),
        )
    )


def exact_median(value_col: str) -> Column:
    """Return a median aggregate over ``with_cumulative_weight`` output, averaging the two middle values."""
    lower = f"min({value_col}) FILTER (WHERE 2 * up_to >= total)"
    upper = f"min({value_col}) FILTER (WHERE 2 * up_to > total)"
    return F.expr(f"(double({lower}) + {upper}) / 2")
