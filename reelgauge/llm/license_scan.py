"""Find license statements with ordered signature rules, using built-in functions only.

A rule is tried only on the documents that have one of its keywords, so nearly all text is just split
into words. Where detections overlap, the more telling one suppresses the other. Only detections are
shuffled, never texts.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.llm.license_rules import RULES, Rule
from reelgauge.llm.text import WORD_PATTERN, ascii_lower, select_text_columns

# Rules are matched against ``<0>first<1>second<2>``, so that a match spells out where it starts and ends.
_SEPARATOR_PATTERN = r"<\d+>"

# The digest keeps apart the texts that share an id or have none.
_DOCUMENT_KEYS = ("doc_id", "digest")


def _rule_table(rules: Sequence[Rule]) -> Column:
    """The rules as one constant array. Looking ahead lets a pattern find matches that overlap each other."""
    records = [
        {
            **rule._asdict(),
            "rule": number,
            "pattern": f"(?=({_SEPARATOR_PATTERN}(?:{rule.pattern.replace(' ', _SEPARATOR_PATTERN)}){_SEPARATOR_PATTERN}))",
        }
        for number, rule in enumerate(rules)
    ]
    fields = "rule: int, label: string, priority: int, lasting: boolean, keywords: array<string>, pattern: string"
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields}>>")


def _find_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A row per match of a rule, and for every document at least one row, whose ``start`` may be null."""
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    numbered = "concat('<0>', array_join(transform(words, (word, i) -> concat(word, '<', i + 1, '>')), ''))"
    gated = F.filter(
        _rule_table(rules), lambda rule: F.arrays_overlap(rule["keywords"], "present")
    )
    return (
        select_text_columns(docs)
        .withColumn("digest", F.xxhash64("text"))
        .select(
            *_DOCUMENT_KEYS,
            F.regexp_extract_all(
                ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0
            ).alias("words"),
        )
        .withColumn(
            "present",
            F.array_intersect("words", F.split(F.lit(" ".join(keywords)), " ")),
        )
        .select(
            *_DOCUMENT_KEYS,
            F.size("words").cast("long").alias("n_words"),
            F.when(F.size("present") > 0, F.expr(numbered)).alias("numbered"),
            F.when(F.size("present") > 0, gated).alias("rules"),
        )
        .selectExpr(*_DOCUMENT_KEYS, "n_words", "numbered", "inline_outer(rules)")
        .selectExpr(
            "*", "explode_outer(regexp_extract_all(numbered, pattern)) AS found"
        )
        .selectExpr(
            *_DOCUMENT_KEYS,
            "n_words",
            "rule",
            "label",
            "priority",
            "lasting",
            "bigint(regexp_extract(found, '^<([0-9]+)>')) AS start",
            "bigint(regexp_extract(found, '<([0-9]+)>$')) AS end",
        )
    )


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Whether a detection overlaps one of higher priority, or lies within one of equal priority that comes first."""
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")
    document = Window.partitionBy(*_DOCUMENT_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = document.orderBy(start, end.desc(), "rule")
    later = document.orderBy(start.desc(), end, F.desc("rule"))
    is_beaten = F.lit(False)
    for level in priorities:
        contained = F.max(F.when(priority == level, end)).over(earlier) >= end
        outranked_before = F.max(F.when(priority > level, end)).over(earlier) > start
        outranked_after = F.min(F.when(priority > level, start)).over(later) < end
        is_beaten |= (priority == level) & (
            contained | outranked_before | outranked_after
        )
    return F.coalesce(is_beaten, F.lit(False))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, its ``detections``, the sorted ``labels`` that stand, and a ``score``.

    A detection has the words from ``start`` up to ``end``, counted from 0, its ``label`` and ``priority``,
    and whether it is ``lasting`` and ``suppressed``. Of equal detections, that of the earlier rule wins. A
    label stands if some detection of it is lasting or not suppressed. The score is the highest priority
    found, as a share of 100, or 0.

    Long texts are scanned in full, and null and empty ones have no words. Repeated rows give one row.
    Different texts get a row each, also if they share an id or have none. No rows give none.
    """
    detection = F.struct("start", "end", "label", "priority", "lasting", "suppressed")
    standing = "filter(detections, found -> found.lasting OR NOT found.suppressed)"
    return (
        _find_matches(docs, rules)
        .repartition(*_DOCUMENT_KEYS)
        .distinct()
        .withColumn(
            "suppressed", _is_suppressed(sorted({rule.priority for rule in rules}))
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_list(F.when(F.isnotnull("start"), detection))).alias(
                "detections"
            ),
        )
        .selectExpr(
            "*",
            f"array_sort(array_distinct({standing}.label)) AS labels",
            "coalesce(array_max(detections.priority), 0) / 100 AS score",
        )
    )
