"""DuckDB SQL fragments shared by the reference queries.

These are deliberately naive (they materialize every fact row and sort whole groups), so that
they verify the Spark jobs independently instead of duplicating their logic.
"""

from reelgauge.rubric import ANSWER_COLUMNS, DESCRIPTION, MAIN_RATINGS, RATING_COLUMNS
from reelgauge.schemas import COUNTS, DETAILS, MEASURES, METRICS, PROFILE, STRING

ANSWER_LIST = ", ".join(ANSWER_COLUMNS)
RATING_LIST = ", ".join(RATING_COLUMNS)
MAIN_RATING_LIST = ", ".join(MAIN_RATINGS)
METRIC_LIST = ", ".join(METRICS)
DETAIL_LIST = ", ".join(DETAILS)
MEASURE_LIST = ", ".join(MEASURES)
PROFILE_LIST = ", ".join(PROFILE)

RUN_TIMESTAMP = "TIMESTAMPTZ '2024-01-30 22:30:00+00'"
IS_VIDEO = "lower(path) LIKE '%.mp4'"
BATCH = "nullif(regexp_extract(path, '^samples/([^/]+)/', 1), '')"


def names(columns: tuple[str, ...]) -> str:
    """Build a table expression with one row per column name."""
    return f"unnest({list(columns)})"


def parse_integer(text: str) -> str:
    """Build SQL that parses text as an integer, allowing surrounding whitespace and underscores between digits."""
    return rf"""CASE WHEN regexp_full_match({text}, '[\s\v]*[+-]?[0-9]+(_[0-9]+)*[\s\v]*')
        THEN TRY_CAST(regexp_replace({text}, '[\s\v_]', '', 'g') AS BIGINT) END"""


def json_kind(text: str) -> str:
    """Build SQL that returns the JSON type, or null if the text is not strictly valid JSON.

    DuckDB's own validation would accept NaN and trailing commas.
    """
    outside_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')
        THEN json_type({text}) END"""


def json_members(text: str) -> str:
    """Build a select list of the JSON ``kind`` and, for objects, the ``keys`` and ``vals`` in reverse order."""
    document = f"CASE WHEN kind = 'OBJECT' THEN {text} END"
    return f"""{json_kind(text)} AS kind,
        list_reverse(json_keys({document})) AS keys, list_reverse(json_extract({document}, '$.*')) AS vals"""


def member(key: str) -> str:
    """Build SQL that looks up a key in the ``json_members`` columns, taking the last value of a duplicate key."""
    return f"vals[list_position(keys, {key})]"


def coerce_integer(value: str) -> str:
    """Build SQL that coerces a JSON value from a model response to an integer."""
    text = f"({value} ->> '$')"
    return f"""CASE WHEN json_type({value}) = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT)
        WHEN lower({text}) = 'true' THEN 1 WHEN lower({text}) = 'false' THEN 0 ELSE {parse_integer(text)} END"""


def _answer_expr(column: str) -> str:
    value = member(f"'{column}'")
    if column == DESCRIPTION:
        return f"CASE WHEN kind = 'OBJECT' THEN coalesce({value} ->> '$', 'N/A') END AS {column}"
    return f"{coerce_integer(value)} AS {column}"


def _detail_expr(column: str) -> str:
    value = member(f"'{column}'")
    if DETAILS[column] == STRING:
        return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END AS {column}"
    return f"CASE WHEN json_type({value}) LIKE '%BIGINT' THEN TRY_CAST({value} ->> '$' AS BIGINT) END AS {column}"


CLEANED_ANSWERS = ", ".join(map(_answer_expr, ANSWER_COLUMNS))

FILE_VIDEO_ID = parse_integer(
    r"regexp_replace(regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', ''), '^Copy of ', '')"
)

MANIFEST_CTE = f"""manifest AS (
    SELECT *, {BATCH} AS batch, 'store://videos/' || path AS uri, 'video/mp4' AS mime_type, {FILE_VIDEO_ID} AS video_id
    FROM media_files WHERE starts_with(path, 'samples/') AND {IS_VIDEO})"""

LATEST_BATCH = f"(SELECT max({BATCH}) FROM media_files)"

OUTCOMES_CTE = f"""{MANIFEST_CTE},
tries AS (
    SELECT path, batch, updated_at, video_id, attempt, response,
           CASE WHEN status IN ('ok', 'quota') THEN status ELSE 'error' END AS status
    FROM (SELECT *, unnest(range(1, 6)) AS attempt FROM manifest WHERE video_id IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT * FROM model_responses) USING (path, attempt)),
outcomes AS (
    SELECT path, batch, updated_at, video_id, status, attempt AS attempts,
           CASE WHEN status = 'ok' THEN response END AS response
    FROM tries WHERE status <> 'quota' OR attempt = 5
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY attempt) = 1)"""

SCORED_CTE = f"""{OUTCOMES_CTE},
scored AS (
    SELECT path, batch, updated_at, video_id, {CLEANED_ANSWERS}
    FROM (SELECT *, {json_members('response')} FROM outcomes) WHERE kind = 'OBJECT')"""

REPLIES_CTE = f"""replies AS (
    SELECT *, {json_members('response')} FROM (SELECT DISTINCT * FROM model_responses WHERE status = 'ok'))"""

POSTS_CTE = """posts AS (
    SELECT *, CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(id) AS BIGINT) END AS video_id
    FROM video_metadata)"""

FACT_CTE = f"""{POSTS_CTE},
fact AS (SELECT * FROM posts JOIN ai_results USING (video_id) WHERE lang IS NOT NULL)"""

POINTS_CTE = f"""{FACT_CTE},
points AS (
    SELECT video_id, min(user_id) AS creator, {', '.join(f'avg({c}) AS {c}' for c in (*RATING_COLUMNS, *COUNTS))}
    FROM fact GROUP BY video_id)"""

FEED_RECORDS_CTE = f"""feed AS (
    SELECT *, {json_members('payload')}, {member("'id'")} ->> '$' AS id FROM (SELECT DISTINCT * FROM metadata_feed)),
records AS (
    SELECT record_id, fetched_at, TRY_CAST(id AS BIGINT) AS video_id, {', '.join(map(_detail_expr, DETAILS))}
    FROM feed WHERE fetched_at IS NOT NULL AND regexp_full_match(id, '[0-9]+') AND video_id IS NOT NULL)"""

BENCHMARKS_CTE = """labels AS (SELECT DISTINCT * FROM human_labels),
benchmarks AS (
    SELECT video_id, field, list_sort(list(value))[(count(*) + 1) // 2] AS human_rating
    FROM labels UNPIVOT (value FOR field IN (unexpectedness, emotional_intensity))
    WHERE value BETWEEN 1 AND 5 GROUP BY ALL)"""


def build_cases_cte(ratings_table: str) -> str:
    """Build a CTE that joins each model rating in ``ratings_table`` to its human benchmark."""
    return f"""cases AS (
    SELECT config_id, video_id, field,
           if(field = 'unexpectedness', ai_unexpectedness_rating, ai_emotional_intensity) AS model_rating, human_rating
    FROM {ratings_table} JOIN benchmarks USING (video_id))"""


CASES_CTE = f"{BENCHMARKS_CTE}, {build_cases_cte('validation_ratings')}"
