"""Helpers for building small corpora and checking results. All text is synthetic test data."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.sources.inputs import create_small_dataframe
from tests.comparing import collect_sorted_tuples

# Column names that the operators use internally.
CLASHING_NAMES = """
    bucket component_id count digit end fingerprint group html keep_id label n_members part place position record
    repeat rest score size start step ticket words
""".split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    return table(spark, enumerate(texts, first_id))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CLASHING_NAMES, "odd.name"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("clash")))


def prose(
    n_words: int,
    seed: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo wé",
) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long n-grams."""
    rng, pool = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(pool, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text with all-caps words, symbol noise or repeated words."""
    words = prose(40, seed).split()
    corrupt_word = random.Random(seed).choice(
        [lambda word: f"{word.upper()}!!", "{}###".format, lambda word: f"{word} " * 9]
    )
    return " ".join(map(corrupt_word, words))


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_shards_balanced_and_contiguous(shards: DataFrame, n_shards: int) -> None:
    assignments = collect_sorted_tuples(shards, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
