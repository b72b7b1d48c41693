"""Predefined queries over the corpus operators, each taking ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``. Where possible,
a query is followed by DuckDB reference SQL for its result, or for the implementation-independent part of it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.llm import recipe
from reelgauge.llm.decontamination import measure_contamination
from reelgauge.llm.exact_dedup import mark_duplicates
from reelgauge.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from reelgauge.llm.language_id import fit_language_model, identify_languages
from reelgauge.llm.license_scan import scan_licenses
from reelgauge.llm.mixing import summarize_mix
from reelgauge.llm.quality import score_quality
from reelgauge.llm.recipe import read_corpus_table
from reelgauge.llm.sampling import in_fold
from reelgauge.llm.sharding import write_shards
from reelgauge.llm.simhash import near_duplicate_groups
from reelgauge.llm.substring_dedup import remove_shared_passages
from reelgauge.llm.text import WORD_PATTERN
from reelgauge.scratch import create_scratch_folder

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}')"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    marked = mark_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("text", 256).alias("text_sha256"),
    )


EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, its source's target word count, the number of words sampled, and the steps that use it."""
    mix = recipe.plan_curriculum(read_corpus_table(spark, data_dir, "documents"))
    return summarize_mix(mix).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "steps"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using a model trained on pages whose markup identifies it."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(label_by_markup(pages)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license mentions in each document. The base columns cover the plain MIT, Apache and GPL names."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(detections, found -> found.lasting)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


BASE_LICENSES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(list_transform(words, lambda word, i: {{'start': i - 1, 'label': CASE
    WHEN word IN ('mit', 'apache') AND words[i + 1] = 'license' THEN word
    WHEN word = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license' THEN 'gpl' END}}), recursive := true)
    FROM texts)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *recipe.LANGUAGE_TEST_FOLD)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in exact or near benchmark matches, and hash the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark, recipe.PHRASE_WORDS).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "n_near",
    )


EXACT_BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), {recipe.PHRASE_WORDS}) AS n FROM benchmark),
wanted AS (SELECT item_id, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
           FROM items WHERE n > 0),
offered AS (SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
                   unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
            FROM texts, (SELECT DISTINCT n FROM wanted)),
hit AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
        FROM offered JOIN wanted USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hit USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a fifth of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs,
        recipe.train_quality_model(docs, read_corpus_table(spark, data_dir, "labels")),
    )
    return scored.select(
        "doc_id",
        in_fold("doc_id", *recipe.QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages from each document that also occur in a document with a smaller id."""
    return remove_shared_passages(read_corpus_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards of equal row counts, and read back each one's shard and slot."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_shards(
        docs, f"{create_scratch_folder(spark)}/shards", recipe.N_SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
