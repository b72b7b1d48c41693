"""Change history derived from the metadata feed.

The feed is skewed: a single creator or video can account for a third of it, so no window here
spans all records of a key. Records are sorted within range slices of similar size, and a second
window over one summary row per key and slice propagates state across slice boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.operators.ordering import assign_range_slices
from reelgauge.rubric import UNEXPECTEDNESS
from reelgauge.schemas import PROFILE


def _build_sliced_series(records: DataFrame, key: str, value_expr: str) -> DataFrame:
    """Build a time series of ``value_expr``, keeping the highest ``record_id`` per key and timestamp.

    Each row gets its ``slice`` and the ``previous`` value for its key within that slice.
    """
    series = records.groupBy(key, "fetched_at").agg(
        F.expr(f"max_by({value_expr}, record_id) AS value")
    )
    previous = F.expr(
        f"lag(value) OVER (PARTITION BY {key}, slice ORDER BY fetched_at)"
    )
    return assign_range_slices(series, [key, "fetched_at"]).withColumn(
        "previous", previous
    )


def profile_history(records: DataFrame) -> DataFrame:
    """Build each creator's SCD Type 2 profile history: numbered versions with contiguous validity periods.

    A version starts at a creator's first record and whenever the profile differs from the previous
    record. ``valid_to`` is null for the current version.
    """
    within_slice = "PARTITION BY user_id, slice ORDER BY fetched_at"
    across_slices = "PARTITION BY user_id ORDER BY slice"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    series = _build_sliced_series(
        records.filter("user_id IS NOT NULL"),
        "user_id",
        f"struct({', '.join(PROFILE)})",
    )
    # Whether a slice's first record starts a version depends on the previous slice.
    candidates = series.filter("value IS DISTINCT FROM previous").selectExpr(
        "user_id", "slice", "fetched_at", "value", "previous IS NULL AS is_first"
    )
    slice_stats = candidates.groupBy("user_id", "slice").agg(
        F.expr("min_by(value, fetched_at) AS first_value"),
        F.expr("max_by(value, fetched_at) AS last_value"),
        F.expr("min(fetched_at) AS first_at"),
        F.expr("min(IF(is_first, NULL, fetched_at)) AS first_change_at"),
        F.expr("count_if(NOT is_first) AS n_changes"),
    )
    boundaries = slice_stats.withColumn(
        "opens_version",
        F.expr(f"first_value IS DISTINCT FROM lag(last_value) OVER ({across_slices})"),
    ).selectExpr(
        "user_id",
        "slice",
        "opens_version",
        f"coalesce(sum(n_changes + int(opens_version)) OVER ({across_slices} {preceding_frame}), 0) AS earlier_versions",
        f"min(IF(opens_version, first_at, first_change_at)) OVER ({across_slices} DESC {preceding_frame}) AS next_start",
    )
    return (
        candidates.join(boundaries, ["user_id", "slice"])
        .filter("opens_version OR NOT is_first")
        .selectExpr(
            "user_id",
            f"earlier_versions + row_number() OVER ({within_slice}) AS version_no",
            "value.*",
            "fetched_at AS valid_from",
            f"coalesce(lead(fetched_at) OVER ({within_slice}), next_start) AS valid_to",
        )
    )


def play_growth(records: DataFrame, results: DataFrame) -> DataFrame:
    """Compute play count growth and the mean unexpectedness rating for each video fetched at least twice."""
    series = _build_sliced_series(
        records.filter("video_plays IS NOT NULL"), "video_id", "video_plays"
    )
    slice_stats = series.groupBy("video_id", "slice").agg(
        F.expr("count(*) AS n_fetches"),
        F.expr("count_if(value < previous) AS n_drops"),
        F.expr("min(fetched_at) AS first_at"),
        F.expr("max(fetched_at) AS last_at"),
        F.expr("min_by(value, fetched_at) AS first_plays"),
        F.expr("max_by(value, fetched_at) AS last_plays"),
    )
    drops_at_boundary = F.expr(
        "first_plays < lag(last_plays) OVER (PARTITION BY video_id ORDER BY slice)"
    )
    video_stats = (
        slice_stats.withColumn("opens_lower", drops_at_boundary)
        .groupBy("video_id")
        .agg(
            F.expr("sum(n_fetches) AS n_fetches"),
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr(
                "max_by(last_plays, slice) - min_by(first_plays, slice) AS plays_gained"
            ),
            F.expr("sum(n_drops) + count_if(opens_lower) AS n_drops"),
        )
    )
    avg_ratings = results.groupBy("video_id").agg(
        F.avg(UNEXPECTEDNESS).alias("avg_unexpectedness")
    )
    return (
        video_stats.filter("n_fetches >= 2")
        .join(avg_ratings, "video_id", "left")
        .selectExpr(
            "video_id",
            "n_fetches",
            "first_at",
            "last_at",
            "plays_gained",
            "plays_gained / ((unix_micros(last_at) - unix_micros(first_at)) / 86400e6) AS plays_per_day",
            "n_drops",
            "avg_unexpectedness",
        )
    )
