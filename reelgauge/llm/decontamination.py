"""Detect and drop training documents that contain benchmark passages, using a positional index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.llm.joins import join_by_id
from reelgauge.llm.phrase_index import build_index, find_passages, indexed_documents
from reelgauge.scratch import materialize, staged


def _count_newly_covered_words(condition: Column) -> Column:
    """For each passage matching ``condition``, count the words not covered by an earlier match in the document."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prev_end = F.max(F.when(condition, F.col("end"))).over(preceding_window)
    return F.when(
        condition,
        F.greatest(F.col("end") - F.greatest("start", max_prev_end), F.lit(0)),
    )


def summarize_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Aggregate the ``find_passages`` matches per document and join them to the ``indexed_documents`` rows."""
    hits = (
        passages.filter("doc_id IS NOT NULL")
        .withColumns(
            {
                "hit": _count_newly_covered_words(F.col("exact")),
                "near": _count_newly_covered_words(F.lit(True)),
            }
        )
        .groupBy("doc_id")
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            F.expr("sort_array(collect_set(item_id) FILTER (WHERE exact))").alias(
                "item_ids"
            ),
        )
    )
    return documents.join(hits, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(n_near, 0) AS n_near",
        "coalesce(item_ids, array()) AS item_ids",
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``n_near`` and the sorted ``item_ids`` of exact matches.

    ``n_hit`` counts words within an exact match of ``ngram_size`` consecutive words from a benchmark item,
    or of the whole item if it is shorter. ``n_near`` also includes matches with up to ``slop`` intervening
    words. Long texts are indexed in full, and null or empty texts have zero words.

    Duplicate rows get the same result, and duplicate items count once. A document with a null id has no
    hits; an item with a null id produces hits but is omitted from ``item_ids``. An empty benchmark produces
    no hits, and empty ``docs`` produces no rows.
    """
    with staged(build_index(docs)) as index:
        passages = find_passages(index, benchmark, ngram_size, slop)
        return materialize(summarize_passages(indexed_documents(index), passages))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents in which ``measure_contamination`` finds a benchmark match, preserving all columns."""
    contamination = measure_contamination(docs, benchmark, ngram_size, slop)
    return join_by_id(
        docs, contamination.filter("n_near > 0").select("doc_id"), "left_anti"
    )
