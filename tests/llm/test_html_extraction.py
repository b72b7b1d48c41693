"""Tests for leaf block parsing, the linear-chain CRF and main text extraction. All pages are synthetic."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest

from reelgauge.llm import queries
from reelgauge.llm.chain_crf import LabelledSequence, ChainCrf, fit_crf, pair_marginals
from reelgauge.llm.html_blocks import extract_leaf_blocks
from reelgauge.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    main_text,
)
from reelgauge.llm.html_layouts import generate_example_pages
from tests.comparing import physical_plan, collect_sorted_tuples
from tests.llm.corpus import run_corpus_sql, prose, table, with_clashing_columns

PAGE_COLUMNS = "page_id long, url string, html string"
LABELLED_COLUMNS = "html string, text string"

ARTICLE_BLOCKS = [
    "Otters return",
    f"{prose(45, 1)}.",
    "It worked.",
    "What next",
    f"{prose(60, 2)}.",
    "clean water",
    "more fish",
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul>".format(
        *ARTICLE_BLOCKS
    )
)
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'
COMMENT_HTML = f"<p>{prose(30, 3)}.</p>"
LAYOUTS = {
    "tags": f"""<header><h1>The Daily</h1><nav>{MENU_HTML}</nav></header><div id="cookieBanner">We use cookies.</div>
        <main><article>{ARTICLE_HTML}<footer>Filed under rivers.</footer></article>
        <section class="comments"><h2>Comments</h2><article>{COMMENT_HTML * 9}</article></section></main>
        <aside>{COMMENT_HTML}</aside><footer>&copy; The Daily</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="nav">{MENU_HTML}</div><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">Buy boots today.</div><form><p>Join our list.</p></form>
        <div class="comment-body">{COMMENT_HTML}</div></div><div class="sidebar">{COMMENT_HTML}</div></div>""",
    "unknown classes": f"""<div class="x1">{MENU_HTML}</div><div class="x2">Cheap boots for all.</div>
        <div class="x3">{ARTICLE_HTML}</div><div class="x4">{MENU_HTML}<p>&copy; The Daily</p></div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; The Daily</table>",
}


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    return fit_extractor(label_by_markup(table(spark, [], PAGE_COLUMNS)))


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<title>No</title><style>p{}</style><script>s='</p>'</script><!-- no -->yes",
            ["yes"],
        ),
        (
            "<p> a\n <b>b</b>c<br>d &amp;&#233;&#x1F600;&nbsp;&lt;p&gt; </p>",
            ["a bc d &é😀 <p>"],
        ),
        ("<div>a<p><b>b<p>c</div></b></span>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<p hidden>no</p><p hidden>no<p>yes<span style='display: none'>no</span>",
            ["yes"],
        ),
        ("<![odd[ no ]]><p title='a>b'>1 < 2 &nonsense;", ["1 < 2 &nonsense;"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (None, []),
        (
            "<svg/>a<SCRIPT src='x'/>b<Script>'</scripts><p>no'</SCRIPT >c<!-->d",
            ["abcd"],
        ),
        (
            "<a HIDDEN href=/no/>no</a><p style = 'display:none' style=''>no</p>yes<a href='cut off",
            ["yes"],
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
    ],
    ids=[
        "unseen",
        "inline",
        "unclosed",
        "hidden",
        "stray",
        "deep",
        "null",
        "self-closing",
        "attributes",
        "numbers",
    ],
)
def test_leaf_blocks_contain_only_visible_text(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a b='", "<a =", "<!--", "</", "<?", "<script>", "<x{}>", "<b></i>"],
)
def test_large_malformed_html_parses_within_time_limit(piece):
    markup = "<p>text</p>" + "".join(map(piece.format, range(50_000)))
    start_time = time.process_time()
    assert [block.text for block in extract_leaf_blocks(markup)] == ["text"]
    assert time.process_time() - start_time < 5


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2, 2))
    boundary_types = rng.integers(2, size=7)
    potentials = transitions[boundary_types] + weights[:, None, None] * [0, 1]
    label_sequences = list(product([0, 1], repeat=7))
    exp_scores = np.exp(
        [
            potentials[range(7), (0, *labels[:-1]), labels].sum()
            for labels in label_sequences
        ]
    )
    expected = np.zeros((7, 2, 2))
    for labels, probability in zip(label_sequences, exp_scores / exp_scores.sum()):
        expected[range(7), (0, *labels[:-1]), labels] += probability
    assert pair_marginals(potentials[..., None], np.array([0]))[
        ..., 0
    ] == pytest.approx(expected)
    crf = ChainCrf(dict(zip("abcdefg", weights)), transitions.tolist())
    assert (
        tuple(crf.decode([[name, "unknown"] for name in "abcdefg"], boundary_types))
        == label_sequences[exp_scores.argmax()]
    )


def test_crf_uses_transitions_to_resolve_ambiguous_features():
    sequences = [
        LabelledSequence([[feature], ["vague"], ["vague"]], [0, 1, 1], [label] * 3)
        for label, feature in enumerate("ab")
    ]
    crf = fit_crf(sequences * 20, n_joints=2)
    assert [
        crf.decode(sequence.features, sequence.joints) for sequence in sequences
    ] == [[0, 0, 0], [1, 1, 1]]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert main_text(LAYOUTS[layout], model).split("\n") == ARTICLE_BLOCKS


def test_exact_match_rate_on_held_out_pages(model):
    assert (
        np.mean(
            [
                main_text(page, model) == text
                for page, text in generate_example_pages(200, seed=1)
            ]
        )
        >= 0.9
    )


def test_learns_custom_layout_from_labelled_pages(spark):
    pages = [
        (
            f"<article>{prose(30, n)}</article><aside>{prose(9, -n)}</aside>",
            prose(9, -n),
        )
        for n in range(1, 21)
    ]
    custom_model = fit_extractor(
        table(spark, [*pages[1:], (None, ""), ("<p>", None)], LABELLED_COLUMNS),
        n_layouts=0,
    )
    assert main_text(pages[0][0], custom_model) == pages[0][1]


def test_handles_edge_case_rows(spark, model):
    paragraphs = [f"{prose(20, n)}." for n in range(3000)]
    long_html = f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)}"
    rows = [
        (1, "a", None),
        (2, None, ""),
        (3, "c", long_html),
        *[(None, "d", f"<nav>{MENU_HTML}</nav>")] * 2,
    ]
    pages = with_clashing_columns(table(spark, rows, PAGE_COLUMNS)).selectExpr(
        "*", "'clash' AS text"
    )
    extracted = extract_main_text(pages, model)
    assert "Exchange" not in physical_plan(extracted)
    assert collect_sorted_tuples(extracted) == [
        *[(None, "d", "")] * 2,
        (1, "a", ""),
        (2, None, ""),
        (3, "c", "\n".join(paragraphs)),
    ]
    assert collect_sorted_tuples(label_by_markup(pages)) == [
        (long_html, "\n".join(paragraphs))
    ]
    assert extract_main_text(table(spark, [], PAGE_COLUMNS), model).isEmpty()


def test_replaces_invalid_utf8_bytes(spark, model):
    # Deliberately inject an invalid UTF-8 byte.
    page = LAYOUTS["tags"].encode().replace(b"Otters", b"Ott\xffers")
    pages = table(spark, [(1, "a", page.hex())], PAGE_COLUMNS).selectExpr(
        "page_id", "url", "string(unhex(html)) AS html"
    )
    expected = [("\n".join(ARTICLE_BLOCKS).replace("Otters", "Ott\ufffders"),)]
    assert (
        collect_sorted_tuples(extract_main_text(pages, model), "text")
        == collect_sorted_tuples(label_by_markup(pages), "text")
        == expected
    )


@pytest.mark.usefixtures("as_in_production")
def test_query_extracts_article_element_text(spark, small):
    expected = []
    for page in run_corpus_sql("FROM pages ORDER BY page_id", small).to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.html_main_text(spark, small)) == expected
