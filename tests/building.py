"""Builders for small input tables. All ids, names, captions and responses are synthetic test data."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelgauge.rubric import (
    ANSWER_COLUMNS,
    DESCRIPTION,
    INTEGER_COLUMNS,
    MAIN_RATINGS,
    SECONDS_TO_SURPRISE,
    UNEXPECTEDNESS,
)
from reelgauge.schemas import COUNTS, INPUT_TABLES

START = datetime(2024, 1, 29, 21, 0, tzinfo=UTC)

# Large enough that consecutive ids collide when cast to double.
BIG_ID = 7_300_000_000_000_000_001


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def listing(spark: SparkSession, *paths: str) -> DataFrame:
    return make_dataframe(
        spark,
        "media_files",
        [{"path": path, "size_bytes": 1, "updated_at": START} for path in paths],
    )


def write_tree(root: Path, *paths: str) -> str:
    """Create a placeholder file for each path, or a directory if the path ends in a slash."""
    for path in paths:
        directory, _, name = path.rpartition("/")
        (root / directory).mkdir(parents=True, exist_ok=True)
        if name:
            (root / path).write_text("not a real video")
    return str(root)


def make_feed_record(record_id: int, minute: float, **payload) -> dict:
    return {
        "record_id": record_id,
        "fetched_at": at_minute(minute),
        "payload": json.dumps(payload),
    }


class _DirtyDataGenerator(random.Random):
    """Samples from small pools of values so that ties, duplicates and nulls are common."""

    def pick(self, *values):
        return self.choice(values)

    def video(self) -> int:
        return BIG_ID + (0 if self.random() < 1 / 3 else self.randrange(40))

    def rating(self) -> int | None:
        return self.pick(1, 2, 2, 3, 3, 4, 4, 5, 5, 5, None, 0, 9, -2)

    def moment(self) -> datetime:
        return at_minute(
            self.pick(0, 1, 1, 3) * 1440 + self.pick(1, 5, 30) * self.randrange(12)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def path(self) -> str:
        batches = (
            "2024-9-30/",
            "2024-9-30/",
            "2024-9-30/",
            "2024-10-01/",
            "é/a b/",
            "",
        )
        directory = self.pick(*(f"samples/{batch}" for batch in batches), "Samples/x/")
        name_template = self.pick(
            "{}",
            "{}",
            "{}",
            "Copy of {}",
            "00{}",
            " {}\t",
            "+{}",
            "copy of {}",
            "{} (1)",
            "{}99",
        )
        return (
            directory
            + name_template.format(self.video())
            + self.pick(".mp4", ".mp4", ".mp4", ".MP4", ".jpg")
        )

    def details(self) -> dict:
        day = f"{self.pick('2023-12', '2024-01')}-{self.pick('03', '04', '17', '31', '32')}"
        return {
            "text": self.pick(
                None,
                "",
                "#Cat#dog!",
                "#cat #cat",
                "a #ПЁС_2 b",
                "## #dog",
                "#é #пёс_2",
            ),
            "gcs_path": self.pick(None, "store://videos/x.mp4"),
            "lang": self.pick("en", "en", "en", "EN", "en ", "", "he", None),
            "user_id": self.pick(7, 7, 7, 8, 9, BIG_ID, None),
            "user_name": self.pick("ada", "ada", "ada", "Ada", None),
            "user_followers": self.pick(10, 10, 10, 2000, None),
            "create_time_iso": self.pick(
                f"{day}T22:30:00Z",
                f"{day}T21:59:59.999999Z",
                f"{day}T00:10:00+03:00",
                f"{day}T20:00:00-05:00",
                f"{day}T24:00:00Z",
                f" {day}T10:00:00Z",
                day,
                "1969-12-31T23:59:59Z",
                None,
            ),
            "duration": self.pick(None, -1, 0, 10, 14, 15, 22, 22, 60),
            **{
                column: self.pick(None, -1, 0, 0, 5, 2**33, *self.sample(range(900), 4))
                for column in COUNTS
            },
        }

    def spoiled(self, text: str) -> str | None:
        # Synthetic, deliberately malformed JSON payloads.
        malformed = (
            None,
            "",
            "null",
            "3",
            text[:-1],
            text + " ok",
            text[:-1] + ",}",
            f"[{text}]",
            f"```{text}```",
        )
        return (
            self.choice(malformed)
            if self.random() < 0.2
            else self.pick(text, f"\n {text}\t")
        )

    def reply(self) -> str | None:
        edge_cases = (
            "N/A",
            None,
            "3.7",
            3.7,
            -3.7,
            "TRUE",
            False,
            [3],
            " 4\n",
            "1_0",
            "9",
            "-1",
            "",
            str(2**63),
        )
        answers = {
            name: self.pick(*"12345", *"12345", self.choice(edge_cases))
            for name in self.sample(INTEGER_COLUMNS, 10)
        }
        return self.spoiled(
            json.dumps(
                {
                    **answers,
                    DESCRIPTION: self.pick("A cat barks. ", "é\n", None, 5, ["a", 1]),
                }
            )
        )

    def embedding(self) -> list | None:
        valid_vector = [float(self.randrange(-99, 100)) for _ in range(32)]
        return self.pick(
            *[valid_vector] * 6,
            [1.0] * 32,
            None,
            [],
            [0.0] * 32,
            [None, *valid_vector[1:]],
            [float("nan")] * 32,
        )


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate input tables with a wide range of data quality issues.

    Most tables are skewed, with a single video accounting for a third of the rows.
    """
    rng = _DirtyDataGenerator(seed)
    paths = sorted(
        {rng.path() for _ in range(160)}
        | {"samples/", "samples//1.mp4", "samples/0/", "samples/é/.mp4"}
    )
    configs = [
        {
            "config_id": config_id,
            "temperature": temperature,
            "top_p": 0.9,
            "prompt_version": version,
            "use_context": use_context,
        }
        for config_id, temperature, version, use_context in [
            ("a", 0.5, "v2", False),
            ("B", 0.5, "v2", True),
            ("c", 0.5, "v2", False),
            ("d", 1.0, "v9", True),
        ]
    ]
    return {
        "media_files": [
            {"path": path, "size_bytes": rng.randrange(3), "updated_at": rng.moment()}
            for path in paths
        ],
        "video_metadata": rng.with_copies(
            [
                {
                    "id": rng.pick(
                        *[str(video_id)] * 4, f" {video_id} ", f"+0{video_id}", None
                    ),
                    **rng.details(),
                }
                for video_id in (rng.video() for _ in range(110))
            ]
        ),
        "metadata_feed": rng.with_copies(
            [
                {
                    "record_id": record_id,
                    "fetched_at": rng.moment() if record_id % 20 else None,
                    "payload": rng.spoiled(
                        json.dumps(
                            {
                                **rng.details(),
                                **rng.pick(
                                    {},
                                    {},
                                    {},
                                    {"duration": 14.5},
                                    {"lang": 7},
                                    {"video_plays": "310"},
                                ),
                                "id": rng.pick(
                                    *[str(video_id), video_id] * 4,
                                    f"-{video_id}",
                                    1.5,
                                    None,
                                    video_id + 100,
                                ),
                            }
                        )
                    ),
                }
                for record_id, video_id in enumerate(rng.video() for _ in range(200))
            ]
        ),
        "model_responses": rng.with_copies(
            [
                {
                    "path": path,
                    "attempt": attempt,
                    "called_at": rng.moment(),
                    "status": (
                        rng.pick(*["ok"] * 5, "quota", "quota", "error", "OK")
                        if i % 12
                        else "quota"
                    ),
                    "latency_ms": rng.pick(None, 10, 35),
                    "response": rng.reply(),
                }
                for i, path in enumerate(paths)
                for attempt in range(1, rng.pick(1, 2, 2, 3, 3, 8))
            ]
        ),
        "ai_results": rng.with_copies(
            [
                {
                    "video_id": rng.video(),
                    **{name: rng.rating() for name in INTEGER_COLUMNS},
                    SECONDS_TO_SURPRISE: rng.pick(None, -1, 0, 5, 10, 22, 99),
                    DESCRIPTION: rng.pick(
                        None, "", "N/A", "A cat barks.", "The cake is a shoe."
                    ),
                }
                for _ in range(80)
            ]
        ),
        "human_labels": rng.with_copies(
            [
                {
                    "video_id": rng.video(),
                    "rater_id": rng.pick(1, 1, 1, 2, 3, 4, 5, None),
                    "unexpectedness": rng.rating(),
                    "emotional_intensity": rng.rating(),
                    "rated_at": rng.pick(None, at_minute(0), at_minute(1)),
                }
                for _ in range(90)
            ]
        ),
        "validation_ratings": rng.with_copies(
            [
                {
                    "config_id": rng.pick(*"aBcz"),
                    "video_id": rng.video(),
                    **{r: rng.rating() for r in MAIN_RATINGS},
                }
                for _ in range(200)
            ]
        ),
        "sweep_responses": rng.with_copies(
            [
                {
                    "config_id": config_id,
                    "video_id": BIG_ID + offset,
                    "response": rng.reply(),
                }
                for config_id in "aBcz"
                for offset in rng.sample(range(40), 38)
            ]
        ),
        "knowledge_docs": [
            {
                "doc_id": 50 - i,
                "text": f"note {i}" if i % 9 else None,
                "embedding": rng.embedding(),
            }
            for i in range(50)
        ],
        "scoring_configs": configs,
        "rubric_prompts": [
            {
                "prompt_version": version,
                "prompt_no": prompt_no,
                "field_name": field,
                "prompt_text": f"{version} prompt {prompt_no}",
                "embedding": field and rng.embedding(),
            }
            for version in ("v1", "v2")
            for prompt_no, field in reversed(list(enumerate((None, *ANSWER_COLUMNS))))
        ],
    }


def make_tables_with_trend(
    n_videos: int = 1400, seed: int = 1
) -> dict[str, list[dict]]:
    """Generate the dirty tables plus ``n_videos`` videos whose plays and share rate increase with unexpectedness."""
    tables = make_dirty_tables(seed)
    rng = _DirtyDataGenerator(seed)
    for video_id in range(n_videos):
        unexpectedness = rng.randint(1, 5)
        followers = int(rng.lognormvariate(7, 2))
        plays = int(followers**0.5 * rng.lognormvariate(3 + 0.4 * unexpectedness, 0.7))
        tables["video_metadata"].append(
            {
                **rng.details(),
                "id": str(video_id),
                "create_time_iso": rng.pick(
                    "2023-06-01T00:00:00Z", "2024-01-02T00:00:00Z"
                ),
                "user_followers": followers,
                "video_plays": plays,
                "video_shares": math.ceil(
                    plays / 200 * rng.lognormvariate(0.4 * (unexpectedness - 3.5), 0.8)
                ),
            }
        )
        random_ratings = {name: rng.rating() for name in INTEGER_COLUMNS}
        tables["ai_results"].append(
            {"video_id": video_id, **random_ratings, UNEXPECTEDNESS: unexpectedness}
        )
    return tables
