"""Test HTML parsing, LSTM gradients, and main-text extraction from unseen pages.

The inline HTML pages are synthetic.
"""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import lstm, queries
from footfall.llm.html_blocks import parse_blocks
from footfall.llm.main_text import BlockLabeller
from footfall.llm.tables import SCHEMAS, read_corpus_table
from footfall.sources.tables import create_local_df
from tests.llm.support import random_text, with_clashing_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

FIRST, SECOND, ASIDE = (f"{random_text(seed, 45)}." for seed in range(3))


def extract_block_texts(page):
    return [block.text for block in parse_blocks(page)]


def create_pages_df(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, SCHEMAS["pages"]))


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return BlockLabeller.fit(
        with_clashing_columns(read_corpus_table(spark, small_dir, "pages"))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>un<b>broken</b>,\n\t a<br>b&nbsp;&amp;&#233;&lt;i&gt;<p>next",
            ["unbroken, a b &é<i>", "next"],
        ),
        (
            '<title>t</title><script>x="</p><p>";</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<DIV title="a>b">1 < 2<ul><li>x<li>y</ul>z</div></div></span>end &amp',
            ["1 < 2", "x", "y", "z", "end &"],
        ),
        (
            "<p>kept <![odd[ x ]]>too<button>Go</button><p>last<a href='cut",
            ["kept too", "last"],
        ),
        (
            "<div>" * 20_000 + "deep &#" + "9" * 9_000,
            ["deep \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["inline", "invisible", "unbalanced", "broken", "deep"],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert extract_block_texts(page) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;= '\"?a9",
                "<p>",
                "</a>",
                "<a",
                "<svg>",
                "<![",
                "<!--",
                "<script>",
            ]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_block_texts("".join(fragments))
    )


def test_extracts_complete_articles_from_unseen_pages(spark, medium_dir, labeller):
    result_df = labeller.extract(read_corpus_table(spark, medium_dir, "pages")).select(
        "html", "text", "n_chars"
    )
    assert "Exchange" not in physical_plan(result_df)
    for page, text, n_chars in collect_rows(result_df):
        assert (text, n_chars) == (extract_article_text(page), len(text))


def test_page_articles_query_covers_every_page(spark, small_dir):
    pages = collect_rows(read_corpus_table(spark, small_dir, "pages"))
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_articles(spark, small_dir), expected)


def test_handles_alternative_layouts_and_edge_case_rows(spark, labeller):
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
    article = f"<h1>A title of note</h1><p>{FIRST}</p><p>{SECOND}</p>"
    layouts = [
        f'<body class="has-sidebar"><header>{menu}</header><div id="cookieNotice"><p>{ASIDE}</div>'
        f'<div class="post-body">{article}<div class="ad-slot">Buy now</div></div><aside><p>{ASIDE}</aside>'
        f"<form><label>Your address</label></form><footer>&copy; Us</footer>",
        f'<main><article>{article}<section id="comments"><article><p>{ASIDE}</article></section></article></main>',
        f"<html><body><div>{menu}</div><div>{article}</div><div>{menu}</div>",
    ]
    cases = dict.fromkeys(layouts, f"A title of note {FIRST} {SECOND}") | {
        None: "",
        "": "",
        f"<nav>{menu}</nav>": "",
    }
    cases[f"<article>{f'<p>{FIRST}' * 3_000}</article>"] = " ".join([FIRST] * 3_000)
    result_df = labeller.extract(
        create_pages_df(spark, [(None, None, page) for page in cases] * 2)
    )
    assert_same_rows(result_df.select("html", "text"), [*cases.items()] * 2)


def test_untrained_labeller_keeps_all_blocks(spark):
    untrained = BlockLabeller.fit(create_pages_df(spark, []))
    assert untrained.extract(create_pages_df(spark, [])).isEmpty()
    assert (
        untrained.extract(create_pages_df(spark, [(1, None, None)])).first().text == ""
    )
    assert untrained.label([parse_blocks("<nav>a</nav><p>b")])[0].all()


def test_distinguishes_identical_blocks_by_surrounding_context():
    def make_labelled_page(num_before, num_inside, num_after):
        blocks = parse_blocks(
            "<p>x" * num_before
            + "<h1>start</h1>"
            + "<p>x" * num_inside
            + "<h2>stop</h2>"
            + "<p>x" * num_after
        )
        return blocks, [False] * (num_before + 1) + [True] * num_inside + [False] * (
            num_after + 1
        )

    block_counts = np.random.default_rng(0).integers(0, 7, (200, 3))
    blocks, labels = make_labelled_page(5, 6, 4)
    assert (
        BlockLabeller.train([make_labelled_page(*counts) for counts in block_counts])
        .label([blocks])[0]
        .tolist()
        == labels
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 4, 1])
    weights = {
        name: values.astype(float)
        for name, values in lstm.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(7, 3))
    logit_grads = rng.normal(size=7)

    def compute_loss():
        return logit_grads @ lstm.compute_logits(
            weights, lstm.forward_steps(weights, inputs, lengths), 7
        )

    weight_grads, input_grads = lstm.compute_gradients(
        weights, list(lstm.forward_steps(weights, inputs, lengths)), logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
