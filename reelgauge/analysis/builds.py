"""Compare two builds of the fact table, ignoring the timestamps and language keys that change on every rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.operators.joins import join_dimension
from reelgauge.schemas import ANSWERS, MEASURES
from reelgauge.scratch import materialize

_COMPARED_COLUMNS = ("lang", "user_id", *MEASURES, *ANSWERS)


def _find_changed_columns(df: DataFrame) -> DataFrame:
    """For each video, list the columns with a value that appears in only one of the builds."""
    structs_sql = ", ".join(
        f"struct('{name}' AS name, string({name}) AS value)"
        for name in _COMPARED_COLUMNS
    )
    return (
        df.selectExpr("video_id", "is_new", f"inline(array({structs_sql}))")
        .groupBy("video_id", "name", "value")
        .agg(F.expr("min(is_new) = max(is_new) AS one_sided"))
        .filter("one_sided")
        .groupBy("video_id")
        .agg(F.sort_array(F.collect_set("name")).alias("changed_columns"))
    )


def diff_builds(old_build: DataFrame, new_build: DataFrame) -> DataFrame:
    """Return the videos whose rows differ between two outputs of ``Warehouse.fact_with_lang``.

    Identical rows are matched one to one, and unmatched rows are counted as removed or added. Comparing
    row counts instead of joining the builds keeps the cost linear in the number of rows per video.
    """
    combined = old_build.withColumn("is_new", F.lit(False)).unionByName(
        new_build.withColumn("is_new", F.lit(True))
    )
    video_diffs = materialize(
        combined.groupBy("video_id", *_COMPARED_COLUMNS)
        .agg(F.expr("count_if(NOT is_new) AS was"), F.expr("count_if(is_new) AS now"))
        .groupBy("video_id")
        .agg(
            F.expr(
                "CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed' ELSE 'changed' END AS change"
            ),
            F.expr("sum(was) AS n_old"),
            F.expr("sum(now) AS n_new"),
            F.expr("sum(greatest(was - now, 0)) AS n_removed"),
            F.expr("sum(greatest(now - was, 0)) AS n_added"),
        )
        .filter("n_removed + n_added > 0")
    )
    changed_video_rows = join_dimension(
        combined,
        video_diffs.filter("change = 'changed'").select("video_id"),
        ["video_id"],
    )
    diffs_with_columns = video_diffs.join(
        _find_changed_columns(changed_video_rows), "video_id", "left"
    )
    return diffs_with_columns.withColumn(
        "changed_columns", F.coalesce("changed_columns", F.array())
    )
