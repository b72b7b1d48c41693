"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

The radix key is the length of a text followed by its bytes. Each pass splits every group on the next
digit (a chunk of bytes) until the group has a single member or its texts are fully consumed. Comparing
raw bytes rules out hash collisions.

The digit width grows with each pass, so long duplicates need few passes. The first pass shuffles only IDs
and a short prefix; the remaining bytes are fetched only for texts that share a length and prefix.
"""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.joins import Groups, join_by_id
from reelgauge.llm.text import ascii_lower, select_text_columns
from reelgauge.scratch import materialize, staged

_DIGIT_GROWTH = 16
_MAX_DIGIT_BYTES = 1024 * 1024


def _refine_duplicate_groups(
    candidates: DataFrame, digit_bytes: int, ignore_case: bool, exit_stack: ExitStack
) -> DataFrame:
    """Split each ``group`` on the next ``digit_bytes`` bytes of ``rest`` and drop singleton groups.

    Groups are disjoint, so the maximum ``doc_id`` in each new group is used as its group ID.
    """
    # Decode as Latin-1 (one character per byte) so that a digit can safely end inside a UTF-8 sequence.
    digit = F.decode(F.substring("rest", 1, digit_bytes), "ISO-8859-1")
    digits = candidates.select(
        "doc_id",
        "group",
        (ascii_lower(digit) if ignore_case else digit).alias("digit"),
        F.substr("rest", F.lit(digit_bytes + 1)).alias("rest"),
    )
    subgroups = digits.groupBy("group", "digit").agg(
        F.max("doc_id").alias("part"), F.count("*").alias("n_members")
    )
    with staged(subgroups.filter("n_members > 1")) as candidate_groups:
        regrouped = Groups(candidate_groups, ["group", "digit"]).attach(
            digits, "doc_id"
        )
        return exit_stack.enter_context(
            staged(
                regrouped.selectExpr(
                    "doc_id",
                    "part AS group",
                    "n_members",
                    "length(rest) = 0 AS ended",
                    "rest",
                )
            )
        )


def find_duplicates(
    docs: DataFrame, ignore_case: bool = True, first_digit_bytes: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for documents whose text occurs more than once."""
    texts = (
        select_text_columns(docs)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", "binary(text) AS bytes")
    )
    prefixes = texts.selectExpr(
        "doc_id",
        "length(bytes) AS group",
        f"substring(bytes, 1, {first_digit_bytes}) AS rest",
    )
    suffixes = texts.selectExpr(
        "doc_id", f"substring(bytes, {first_digit_bytes + 1}) AS rest"
    )
    with ExitStack() as exit_stack:
        digit_bytes = first_digit_bytes
        pending = join_by_id(
            suffixes,
            _refine_duplicate_groups(prefixes, digit_bytes, ignore_case, exit_stack)
            .select("doc_id", "group")
            .distinct(),
        )
        resolved = []
        while not (resolved and pending.isEmpty()):
            digit_bytes = min(digit_bytes * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
            refined = _refine_duplicate_groups(
                pending, digit_bytes, ignore_case, exit_stack
            )
            resolved.append(
                refined.filter("ended").selectExpr(
                    "doc_id", "group AS keep_id", "n_members AS group_size"
                )
            )
            pending = refined.filter("NOT ended")
        return materialize(reduce(DataFrame.union, resolved).distinct())


def mark_duplicates(
    docs: DataFrame, ignore_case: bool = True, first_digit_bytes: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized ``text`` for every row.

    Texts are compared byte by byte over their full length, after ASCII lowercasing if ``ignore_case``
    is set. Null and empty texts are treated as equal. The document with the largest ID in each group is
    kept. Repeated rows each count towards ``group_size`` and get the same result. Rows with a null ID
    are kept as singleton groups. Empty input returns an empty DataFrame.
    """
    return join_by_id(
        select_text_columns(docs),
        find_duplicates(docs, ignore_case, first_digit_bytes),
        "left",
    ).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.expr("keep_id IS NULL OR keep_id = doc_id").alias("kept"),
        (ascii_lower(F.col("text")) if ignore_case else F.col("text")).alias("text"),
    )
