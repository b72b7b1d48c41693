"""Incrementally update each model configuration's accuracy as human labels arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgauge.operators.joins import join_dimension
from reelgauge.streaming.runner import StreamOptions, deduplicate_stream, start_stream
from reelgauge.streaming.tables import LiveTables
from reelgauge.validation.benchmarks import benchmarks_of_distinct, side_by_side


def live_agreement(
    labels: DataFrame, ratings: DataFrame, tables: LiveTables, options: StreamOptions
) -> StreamingQuery:
    """Maintain ``tables.benchmarks`` and ``tables.setting_accuracy`` for a static table of model ``ratings``.

    When a label updates a video's benchmark, that video's errors against the old benchmark are
    retracted and those against the new one are added. No other videos are reprocessed.
    """

    def write_batch(updated: DataFrame, load_id: str) -> None:
        previous = tables.benchmarks.read().join(updated, "video_id", "left_semi")
        changes = updated.withColumn("sign", F.lit(1)).unionByName(
            previous.withColumn("sign", F.lit(-1))
        )
        deltas = side_by_side(
            join_dimension(ratings, changes, ["video_id"]), keep=("config_id", "sign")
        ).selectExpr(
            "config_id",
            "bigint(sign) AS n_cases",
            "IF(model_rating IS NULL, 0L, sign) AS n_pairs",
            "sign * abs(double(model_rating) - human_rating) AS total_error",
        )
        accuracy = (
            deltas.unionByName(tables.setting_accuracy.read().drop("mae"))
            .groupBy("config_id")
            .agg(
                *(
                    F.expr(f"sum({name}) AS {name}")
                    for name in ("n_cases", "n_pairs", "total_error")
                ),
                F.expr("try_divide(sum(total_error), sum(n_pairs)) AS mae"),
            )
        )
        # The deltas depend on the previous benchmarks, so write the accuracy first to keep replays idempotent.
        tables.setting_accuracy.upsert(accuracy, load_id)
        tables.benchmarks.upsert(updated, load_id)

    return start_stream(
        benchmarks_of_distinct(deduplicate_stream(labels, labels.columns)),
        options,
        write_batch,
        "update",
    )
