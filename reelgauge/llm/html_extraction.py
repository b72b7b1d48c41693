"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

A labelled page pairs its ``html`` with the expected ``text``, one block per line. Pages can be labelled
manually, or by ``label_by_markup`` when their markup identifies the article.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.llm.batches import map_batches
from reelgauge.llm.chain_crf import LabelledSequence, ChainCrf, fit_crf
from reelgauge.llm.html_blocks import (
    CONTENT_SECTIONS,
    Block,
    extract_block_features,
    extract_leaf_blocks,
)
from reelgauge.llm.html_layouts import generate_example_pages
from reelgauge.llm.sampling import bounded_sample
from reelgauge.sources.inputs import require_columns, create_small_dataframe

# For training, each page is split into chains of at most this many blocks.
CHAIN_BLOCKS = 40

# Crawled pages may use other encodings or be truncated mid-character.
_VALID_HTML = "make_valid_utf8(html) AS html"

_N_BOUNDARY_TYPES = 3
_CHAIN_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "joints": pa.list_(pa.int32()),
        "labels": pa.list_(pa.int32()),
        "before": pa.int32(),
    }
)


def _classify_boundaries(blocks: list[Block]) -> list[int]:
    """Classify the boundary before each block: 0 for a new section, 1 if only the container changes, else 2."""
    return [
        (
            (previous.element.parts == block.element.parts)
            * (1 + (previous.container == block.container))
            if previous
            else 0
        )
        for previous, block in zip([None, *blocks], blocks)
    ]


def _extract_marked_up_article(html: str | None) -> str | None:
    """Return the text marked up as the article if it covers over half of the page's prose, otherwise ``None``."""
    blocks = extract_leaf_blocks(html)

    def is_article_block(block: Block) -> bool:
        sections = set(block.element.parts) - (
            {"header"} if block.element.block_tag == "h1" else set()
        )
        return "article" in sections and sections <= CONTENT_SECTIONS

    article_blocks = list(filter(is_article_block, blocks))
    covers_most_prose = 2 * sum(block.prose for block in article_blocks) > sum(
        block.prose for block in blocks
    )
    return (
        "\n".join(block.text for block in article_blocks) if covers_most_prose else None
    )


def label_by_markup(pages: DataFrame, max_pages: int = 400) -> DataFrame:
    """Sample up to ``max_pages`` pages by ID and return ``html`` and ``text`` for those with article markup."""

    def label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "text",
            pa.array(
                map(_extract_marked_up_article, batch["html"].to_pylist()), pa.string()
            ),
        )

    sanitized = require_columns(pages, ["page_id", "html"], "pages").selectExpr(
        "page_id", _VALID_HTML
    )
    sampled = bounded_sample(sanitized, "page_id", max_pages)
    return map_batches(
        sampled.select("html"), label_batch, "html string, text string", "html"
    ).filter("text IS NOT NULL")


def _build_chain_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    chains = []
    for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
        blocks, expected_lines = extract_leaf_blocks(html), {
            " ".join(line.split()) for line in text.split("\n")
        }
        features = extract_block_features(blocks)
        boundaries = _classify_boundaries(blocks)
        labels = [int(block.text in expected_lines) for block in blocks]
        for start in range(0, len(blocks), CHAIN_BLOCKS):
            span = slice(start, start + CHAIN_BLOCKS)
            chains.append(
                LabelledSequence(
                    features[span],
                    boundaries[span],
                    labels[span],
                    labels[start - 1] if start else 0,
                )
            )
    return pa.RecordBatch.from_pylist(
        [chain._asdict() for chain in chains], _CHAIN_SCHEMA
    )


def fit_extractor(
    labelled_pages: DataFrame, n_layouts: int = 500, max_chains: int = 2000
) -> ChainCrf:
    """Train on labelled pages, augmented with ``n_layouts`` synthetic pages covering other common layouts.

    Parsing and feature extraction run on the executors. The model is fitted on at most ``max_chains``
    chains of ``CHAIN_BLOCKS`` blocks, sampled by hash. Rows with a null ``text`` are ignored.
    """
    real_pages = require_columns(
        labelled_pages, ["html", "text"], "labelled pages"
    ).filter("text IS NOT NULL")
    real_pages = real_pages.selectExpr(_VALID_HTML, "make_valid_utf8(text) AS text")
    pages = real_pages.union(
        create_small_dataframe(
            labelled_pages.sparkSession,
            generate_example_pages(n_layouts),
            "html string, text string",
        )
    )
    schema = "features array<array<string>>, joints array<int>, labels array<int>, before int"
    chains = map_batches(pages, _build_chain_batch, schema, "html")
    sampled = chains.orderBy(F.xxhash64(*chains.columns)).limit(max_chains).toArrow()
    return fit_crf(
        [LabelledSequence(**chain) for chain in sampled.to_pylist()], _N_BOUNDARY_TYPES
    )


def main_text(html: str | None, model: ChainCrf) -> str:
    """Return the blocks of a page that the model classifies as article text, one per line."""
    blocks = extract_leaf_blocks(html)
    labels = model.decode(extract_block_features(blocks), _classify_boundaries(blocks))
    return "\n".join(block.text for block, label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, without a shuffle.

    Pages are parsed in full, even if long, deeply nested or malformed. The text is empty for pages that
    are null, empty or have no article. Invalid UTF-8 bytes are replaced with U+FFFD. IDs and URLs pass
    through, including nulls and duplicates, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(
            [
                main_text(html, broadcast_model.value)
                for html in batch["html"].to_pylist()
            ],
            pa.string(),
        )
        return batch.drop_columns("html").append_column("text", texts)

    require_columns(pages, ["page_id", "url", "html"], "pages")
    sanitized = pages.selectExpr("bigint(page_id)", "url", _VALID_HTML)
    return map_batches(
        sanitized, extract_batch, "page_id long, url string, text string", "html"
    )
