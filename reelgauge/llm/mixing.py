"""Mix data sources according to target weights that vary during training.

A source's schedule lists its weights at evenly spaced points from the start of training (0) to the end
(1), with linear interpolation in between. Its integral is the source's cumulative demand for words. Each
source's documents are put in a seeded random order that repeats every epoch. Inverting the cumulative
demand at a document's word offset gives its training position, and a range sort on those positions
interleaves the sources. Only IDs and sizes are shuffled until ``apply_mix`` joins the text back in.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgauge.errors import InvalidInputError
from reelgauge.llm.joins import join_by_id, compute_partition_offsets
from reelgauge.llm.text import NON_WHITESPACE_PATTERN, select_text_columns
from reelgauge.operators.ordering import with_position
from reelgauge.scratch import materialize
from reelgauge.sources.inputs import create_small_dataframe

Schedule = Sequence[float]


class Mix(NamedTuple):
    """``documents``: doc_id, source, size, source_size, target. ``draws``: doc_id, size, epoch, position, step."""

    documents: DataFrame
    draws: DataFrame


def _count_words(text_col: str) -> Column:
    return F.regexp_count(
        F.coalesce(text_col, F.lit("")), F.lit(NON_WHITESPACE_PATTERN)
    ).cast("long")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``source`` and ``size`` (word count, split on ASCII whitespace).

    Null and empty texts have size 0, and rows with a null ID are dropped. Rows are deduplicated by ID,
    keeping the one with the most words. Ties go to the source that sorts last.
    """
    versions = (
        select_text_columns(docs, "source")
        .filter("doc_id IS NOT NULL")
        .withColumn("size", _count_words("text"))
    )
    longest_versions = versions.groupBy("doc_id").agg(
        F.max(F.struct("size", "source")).alias("longest")
    )
    return materialize(
        longest_versions.select("doc_id", "longest.source", "longest.size")
    )


def _deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Keep the ``record`` that ``measure_documents`` selected per ID. Tasks deduplicate locally before the shuffle."""
    # Spark cannot compare maps or variants, but it can serialize them to JSON.
    sort_keys = (
        _count_words("record.text"),
        F.col("record.source"),
        F.xxhash64(F.to_json("record")),
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*(key.desc() for key in sort_keys))
    )
    return records.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _knots(schedule: Schedule) -> list[float]:
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise InvalidInputError(
            f"a schedule needs finite weights that are not negative, not {schedule}"
        )
    return [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)


def create_schedule_table(
    spark: SparkSession, schedules: Mapping[str | None, Schedule]
) -> DataFrame:
    """Create a table of ``source`` and ``schedule``. The ``None`` key applies to documents with a null source."""
    rows = [(source, _knots(schedule)) for source, schedule in schedules.items()]
    return create_small_dataframe(spark, rows, "source string, schedule array<double>")


def assign_schedules_round_robin(
    doc_sizes: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Assign schedules round-robin to all sources, ordered by code point with nulls last."""
    ranked_sources = with_position(
        doc_sizes.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "rank",
    )
    schedule_array = F.array(*(F.lit(_knots(schedule)) for schedule in schedules))
    return ranked_sources.select(
        "source", schedule_array[(F.col("rank") - 1) % len(schedules)].alias("schedule")
    )


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``source`` in an array to make a null-safe join key."""
    return df.withColumn("queue", F.array("source")).drop("source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add the cumulative ``demand`` at each schedule knot and the mean ``weight``."""
    return schedules.withColumn(
        "demand",
        F.expr("""
        aggregate(sequence(1, size(schedule) - 1), array(0D),
                  (areas, i) -> array_append(areas, areas[i - 1] + (schedule[i - 1] + schedule[i]) / 2))
    """),
    ).withColumn("weight", F.expr("element_at(demand, -1) / (size(schedule) - 1)"))


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight. Any excess over a source's capacity is redistributed to the others by weight."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        total_words, n_exhausted, exhausted_words, remaining_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if n_exhausted <= prev_n_exhausted or not remaining_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = (
            (total_words if budget is None else budget) - (exhausted_words or 0)
        ) / remaining_weight
        prev_n_exhausted = n_exhausted


def _generate_draws(doc_offsets: DataFrame, max_epochs: int) -> DataFrame:
    """Return the training position of each (document, epoch) pair whose midpoint is within the source's target."""
    return (
        doc_offsets.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + words_ahead + size / 2 AS middle")
        .filter("middle < target")
        .selectExpr("*", "middle / target * element_at(demand, -1) AS due")
        .selectExpr("*", "size(filter(demand, reached -> reached < due)) - 1 AS leg")
        .selectExpr("*", "due - demand[leg] AS area", "schedule[leg] AS height")
        .selectExpr("*", "schedule[leg + 1] - height AS slope")
        # Solve height * x + slope * x^2 / 2 = area for x, in a form that is also valid when the slope is zero.
        .selectExpr(
            "*",
            "2 * area / (height + sqrt(greatest(height * height + 2 * slope * area, 0))) AS x",
        )
        .selectExpr(
            "doc_id", "size", "epoch", "(leg + x) / (size(schedule) - 1) AS position"
        )
    )


def _assign_training_steps(draws: DataFrame) -> DataFrame:
    """Range-sort the draws by position and assign a zero-based ``step``."""
    sort_keys = ["position", "doc_id", "epoch"]
    # The low 33 bits of ``monotonically_increasing_id`` are the row index within the partition.
    sorted_draws = materialize(
        draws.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            f"monotonically_increasing_id() % {2**33} AS place",
        )
    )
    return sorted_draws.join(
        compute_partition_offsets(sorted_draws, "part"), "part"
    ).selectExpr(*draws.columns, "start + place AS step")


def plan_mix(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan how often and when each document from ``measure_documents`` is sampled during training.

    ``budget`` is the target word count and defaults to the corpus size. Each source is used for at
    most ``max_epochs`` epochs. Documents are never split, so a source deviates from its target by at
    most half a document. A null source is treated as a regular source, sources without a schedule
    have weight 0, and documents with no words are never sampled. Ties in position are broken by ID.
    The result is independent of partitioning, and empty input returns an empty mix.
    """
    if max_epochs < 1:
        raise InvalidInputError(f"max_epochs must be at least 1, not {max_epochs}")
    # Order each source by a seeded hash and bucket it by the hash's high bits, so no task holds an entire source.
    bucket_bits = int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    hashed_docs = _with_null_safe_key(doc_sizes).withColumn(
        "ticket", F.xxhash64(F.lit(seed), "doc_id")
    )
    hashed_docs = hashed_docs.withColumn(
        "stretch", F.shiftright("ticket", 64 - bucket_bits)
    )
    buckets = hashed_docs.groupBy("queue", "stretch").agg(F.sum("size").alias("words"))

    source_sizes = hashed_docs.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(
            _integrate_schedules(_with_null_safe_key(schedules)), "queue", "left"
        ).fillna(0.0, ["weight"])
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("queue").orderBy("stretch")
    ) - F.col("words")
    buckets = buckets.withColumn("words", bucket_offset).join(
        _with_targets(sources, budget, max_epochs), "queue"
    )

    local_offset = F.sum("size").over(
        Window.partitionBy("queue", "stretch").orderBy("ticket", "doc_id")
    ) - F.col("size")
    word_offset = F.col("words") + local_offset
    doc_offsets = materialize(
        hashed_docs.join(buckets, ["queue", "stretch"]).withColumn(
            "words_ahead", word_offset
        )
    )
    documents = doc_offsets.selectExpr(
        "doc_id", "queue[0] AS source", "size", "source_size", "target"
    )
    return Mix(
        documents, _assign_training_steps(_generate_draws(doc_offsets, max_epochs))
    )


def summarize_mix(mix: Mix) -> DataFrame:
    """Return every document with its sampled word count (``taken``, including repeats) and its training ``steps``."""
    draw_stats = mix.draws.groupBy("doc_id").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("step")).alias("steps"),
    )
    return mix.documents.join(draw_stats, "doc_id", "left").withColumns(
        {
            "taken": F.coalesce("taken", F.lit(0)),
            "steps": F.coalesce("steps", F.array()),
        }
    )


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return one document row per draw in training order, preserving all columns regardless of name or type."""
    records = docs.select("doc_id", F.struct("*").alias("record"))
    if docs.filter("doc_id IS NOT NULL").count() > mix.documents.count():
        records = _deduplicate_by_id(records)
    # Steps are contiguous, so partition bounds are known. ``orderBy`` would rescan all text to sample the bounds.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(f"int(step * {n_partitions} div {max(mix.draws.count(), 1)})")
    sampled_records = join_by_id(records, mix.draws.select("doc_id", "step"))
    return (
        sampled_records.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("step")
        .select("record.*")
    )
