"""Queries that ingest the metadata feed, upsert it into stored tables and track changes over time."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.analysis.builds import diff_builds
from reelgauge.operators import history
from reelgauge.operators.star import prepare_star_inputs
from reelgauge.plans import metadata
from reelgauge.plans.star import rebuild_fact
from reelgauge.queries import sql
from reelgauge.queries.dataset import MERGE_AT, RUN_AT, Dataset
from reelgauge.queries.warehouse import warehouse_with_fact
from reelgauge.sources.warehouse import format_run_id

_LATEST_RECORDS_CTE = f"""{sql.FEED_RECORDS_CTE},
newest AS (
    FROM records QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, record_id DESC) = 1)"""


def load_metadata_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metadata feed, quarantine invalid records and return the table of valid records."""
    dataset = Dataset(spark, data_dir)
    store = metadata.MetadataStore(spark, dataset.output)
    metadata.load_feed(store, dataset["metadata_feed"])
    return store.records.read()


LOAD_METADATA_FEED_SQL = f"WITH {sql.FEED_RECORDS_CTE} SELECT * FROM records"


def upsert_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed record for each video into the metadata table and return the table."""
    dataset = Dataset(spark, data_dir)
    store = metadata.MetadataStore(spark, dataset.output)
    metadata.import_metadata(store, dataset["video_metadata"])
    metadata.upsert_metadata(store, dataset.feed_records)
    return store.current.read()


UPSERT_METADATA_SQL = f"""
WITH {_LATEST_RECORDS_CTE}, {sql.POSTS_CTE}
SELECT video_id, {sql.DETAIL_LIST}, record_id, fetched_at,
       if(video_id IN (SELECT video_id FROM posts), 'updated', 'inserted') AS outcome
FROM newest
UNION ALL
SELECT video_id, {sql.DETAIL_LIST}, NULL, NULL, 'kept' FROM posts ANTI JOIN newest USING (video_id)"""


def merge_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally rebuild the fact rows for videos in the feed and return the full fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_fact(dataset)
    metadata.merge_fact_changes(
        warehouse, dataset.feed_records, dataset["ai_results"], MERGE_AT
    )
    return warehouse.fact_with_lang()


MERGED_FACT_WITHOUT_KEYS_SQL = f"""
WITH {_LATEST_RECORDS_CTE}, {sql.FACT_CTE}
SELECT video_id, user_id, {sql.MEASURE_LIST}, {sql.ANSWER_LIST},
       DATE '2024-01-31' AS analysis_date, {sql.RUN_TIMESTAMP} AS created_at, lang
FROM fact ANTI JOIN newest USING (video_id)
UNION ALL
SELECT video_id, user_id, {sql.MEASURE_LIST}, {sql.ANSWER_LIST},
       DATE '2024-02-15', TIMESTAMPTZ '2024-02-14 22:30:00+00', lang
FROM newest JOIN ai_results USING (video_id) WHERE lang IS NOT NULL"""


def diff_star_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the fact table from the upserted metadata and return the videos whose data changed."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse_with_fact(dataset)
    results_df = dataset["ai_results"]
    merged_df = upsert_metadata(spark, data_dir).withColumnRenamed("video_id", "id")
    rebuild_fact(
        warehouse, prepare_star_inputs(merged_df, results_df), results_df, MERGE_AT
    )
    return diff_builds(
        warehouse.fact_with_lang(format_run_id(RUN_AT)), warehouse.fact_with_lang()
    )


_DIFF_COLUMN_LIST = f"lang, user_id, {sql.MEASURE_LIST}, {sql.ANSWER_LIST}"

DIFF_STAR_BUILDS_SQL = f"""
WITH {sql.FACT_CTE},
was AS (SELECT video_id, {_DIFF_COLUMN_LIST} FROM fact),
now AS (SELECT video_id, {_DIFF_COLUMN_LIST} FROM ({UPSERT_METADATA_SQL}) JOIN ai_results USING (video_id) WHERE lang NOT NULL),
tagged AS (
    SELECT 'old' AS tag, * FROM was UNION ALL SELECT 'new', * FROM now
    UNION ALL SELECT 'removed', * FROM (FROM was EXCEPT ALL FROM now)
    UNION ALL SELECT 'added', * FROM (FROM now EXCEPT ALL FROM was)),
one_sided AS (
    SELECT DISTINCT video_id, name
    FROM (SELECT tag, video_id, COLUMNS(* EXCLUDE (tag, video_id))::VARCHAR FROM tagged WHERE tag IN ('old', 'new'))
    UNPIVOT INCLUDE NULLS (value FOR name IN ({_DIFF_COLUMN_LIST})) GROUP BY video_id, name, value HAVING min(tag) = max(tag)),
counts AS (
    SELECT video_id, count(*) FILTER (tag = 'old') AS n_old, count(*) FILTER (tag = 'new') AS n_new,
           count(*) FILTER (tag = 'removed') AS n_removed, count(*) FILTER (tag = 'added') AS n_added
    FROM tagged GROUP BY video_id)
SELECT video_id, CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change,
       n_old, n_new, n_removed, n_added,
       ARRAY(SELECT name FROM one_sided o WHERE o.video_id = c.video_id AND n_old * n_new > 0 ORDER BY name)
           AS changed_columns
FROM counts c WHERE n_removed + n_added > 0"""


def creator_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 profile history, with one valid version per creator at any time."""
    dataset = Dataset(spark, data_dir)
    table = metadata.MetadataStore(spark, dataset.output).profile_history
    table.replace(history.profile_history(dataset.feed_records))
    return table.read()


CREATOR_PROFILE_HISTORY_SQL = f"""
WITH {sql.FEED_RECORDS_CTE},
kept AS (
    SELECT *, json_array({sql.PROFILE_LIST}) AS profile FROM records WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, fetched_at ORDER BY record_id DESC) = 1),
starts AS (FROM kept QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY fetched_at))
SELECT user_id, row_number() OVER w AS version_no, {sql.PROFILE_LIST},
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY fetched_at)"""


def play_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's play count growth across fetches, along with its mean unexpectedness."""
    dataset = Dataset(spark, data_dir)
    return history.play_growth(dataset.feed_records, dataset["ai_results"])


PLAY_GROWTH_SQL = f"""
WITH {sql.FEED_RECORDS_CTE},
kept AS (
    FROM records WHERE video_plays IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY record_id DESC) = 1),
growth AS (
    SELECT video_id, count(*) AS n_fetches, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
           arg_max(video_plays, fetched_at) - arg_min(video_plays, fetched_at) AS plays_gained,
           plays_gained * 86400e6 / (epoch_us(last_at) - epoch_us(first_at)) AS plays_per_day,
           count(*) FILTER (video_plays < earlier_plays) AS n_drops
    FROM (SELECT *, lag(video_plays) OVER (PARTITION BY video_id ORDER BY fetched_at) AS earlier_plays FROM kept)
    GROUP BY video_id HAVING count(*) >= 2)
SELECT *, (SELECT avg(ai_unexpectedness_rating) FROM ai_results r WHERE r.video_id = g.video_id) AS avg_unexpectedness
FROM growth g"""
