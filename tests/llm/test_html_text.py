"""Tests for main text extraction on synthetic pages with layouts absent from the training data."""

import html
import re

import pytest
from pyspark.sql.functions import col, lit, struct

from entrymart.llm import queries
from entrymart.llm.html_blocks import FEATURES, parse_blocks
from entrymart.llm.html_examples import generate_labelled_blocks
from entrymart.llm.html_text import (
    BlockDecisionTree,
    extract_main_text,
    extract_text_blocks,
)
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT, PAGE_SCHEMA, prose, with_conflicting_columns
from tests.samples import table

FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose(3, 50)
STORY = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
TEXT = f"A title {FIRST} Yes. {SECOND}"
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{STORY}</article>"
    f"<section id='comments'><article><p>{OTHER * 5}</p></article></section></main><footer>{OTHER}</footer>",
    "named parts": f"<div class='cookieBanner'>{OTHER}</div><div class='page has-sidebar'><div class='post'>{STORY}"
    f"<div class='share-bar'>Tell a friend</div></div><div id='sidebar'><p>{OTHER}</p></div></div>",
    "unnamed parts": f"<div class='x1'>{MENU}</div><div class='x2'>Buy now and save</div><div class='x3'>{STORY}</div>"
    f"<div class='x4'><div><a href='/u'>reader</a><p>{OTHER}</p></div></div><div>© Site</div>",
    "no title tag": f"<div>{MENU}</div><div>{STORY.replace('h1>', 'h3>')}</div><div>All rights are reserved</div>",
    "site name as title": f"<div><div id='header'><h1>Site</h1></div><div>{STORY.replace('h1>', 'h2>')}</div>"
    "<div>Buy now and save</div></div><div>© Site</div>",
    "nothing else": STORY,
    "flat": f"{MENU}{STORY}{MENU}<p>© Site</p>",
    "inside one form": f"<form><div role='navigation'>Menu</div><div>{STORY}</div><button>Send</button></form>",
    "named wrapper": f"<div class='with-sidebar'><aside>{OTHER}</aside><div>{STORY.replace('h1>', 'h2>')}</div></div>",
    "descriptive classes": f"<div class='layout has-sidebar'><article class='post tag-social comments-open'>"
    f"{STORY.replace('h1>', 'h2>')}</article><div class='sidebar'>{OTHER}</div></div><footer>{OTHER}</footer>",
    "unclosed menu": f"<nav><ul><li><a href='/'>Home</ul><article>{STORY}<aside>{OTHER}</aside></article>",
    "teasers": f"<article><h2><a href='/b'>More</a></h2><p>{OTHER * 3}</p></article><article>{STORY}</article>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return BlockDecisionTree.train(generate_labelled_blocks(spark))


def _make_pages(spark, html_pages):
    return table(
        spark,
        PAGE_SCHEMA,
        ({"page_id": page_id, "html": page} for page_id, page in enumerate(html_pages)),
    )


def _features_used(node):
    return (
        {node.feature} | _features_used(node.low) | _features_used(node.high)
        if node.feature
        else set()
    )


def test_block_features_include_own_and_neighbour_word_count_and_link_density():
    blocks = parse_blocks(
        "<p>one two<div><a href=x>ab</a> cd <a name=y>efgh</a></div>end"
    )
    expected = [
        ("one two", 2, 0, 0, 0, 3, 0.25),
        ("ab cd efgh", 3, 0.25, 2, 0, 1, 0),
        ("end", 1, 0, 3, 0.25, 0, 0),
    ]
    assert [block[:7] for block in blocks] == expected


def test_tree_uses_neighbour_features_and_generalizes_to_held_out_pages(spark, tree):
    used = _features_used(tree)
    assert {"words", "link_density"} <= used and any(
        name.startswith(("previous", "next")) for name in used
    )
    held_out = generate_labelled_blocks(spark, pages_per_layout=16).exceptAll(
        generate_labelled_blocks(spark)
    )
    assert (
        held_out.filter(tree.accepts(struct("*")) != col("is_content")).count()
        < 0.02 * held_out.count()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(spark, tree, layout):
    assert (
        extract_main_text(_make_pages(spark, [LAYOUTS[layout]]), tree).first().text
        == TEXT
    )


@pytest.mark.parametrize(
    "sizes", [(40, 300), (12, 300), (300, 40), (60, 60, 60, 60)], ids=str
)
def test_extracts_full_article_split_across_sibling_elements(spark, tree, sizes):
    paragraph_pairs = [
        [prose((index, half), size // 2) for half in (0, 1)]
        for index, size in enumerate(sizes)
    ]
    lead, *rest = (
        f"<p>{first}</p><p>Yes.</p><p>{second}</p>" for first, second in paragraph_pairs
    )
    parts = [f"<div>{part}</div>" for part in (f"<h1>A title</h1>{lead}", *rest)]
    blocks = [
        "A title",
        *(
            text
            for first, second in paragraph_pairs
            for text in (first, "Yes.", second)
        ),
    ]
    footer = (
        f"<div><div><a href='/u'>reader</a><p>{OTHER}</p></div></div><div>© Site</div>"
    )
    articles = [
        "".join(parts),
        f"<div>{''.join(parts)}</div>",
        f"<div class='ad'>{OTHER}</div>".join(parts),
    ]
    pages = [f"<div>{MENU}</div>{article}{footer}" for article in articles]
    texts_df = extract_main_text(_make_pages(spark, pages), tree).select("text")
    assert_rows(texts_df, [(" ".join(blocks),)] * len(pages))
    for page in pages:
        assert [
            text
            for text, *features in parse_blocks(page)
            if features[FEATURES.index("in_body")]
        ] == blocks


def test_strips_markup_and_decodes_html_entities(spark, tree):
    page = (
        "<title>No</title><style>p{}</style><article><p> in<b>line</b>\n\t&lt;b&gt; &amp;amp; &#233;&euro;<br>next"
        "<script>x='</p>'</script><!-- <p>no --><p hidden>no<P title='a>b'>last <a href=x>link</a> here &amp"
    )
    assert (
        extract_main_text(_make_pages(spark, [page]), tree).first().text
        == "inline <b> &amp; é€ next last link here &"
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>one <span hidden>no <span>no</span> no</span>two", ["one two"]),
        (
            "<p>one <ins class='adsbyexample'>no</ins><a href=x class='text-ad'>no</a>two",
            ["one two"],
        ),
        ("<p>one<b style='display: none'>never closed<p>two", ["one", "two"]),
        (
            "<p>one <video>Your browser is too old</video><span class='comment lead'>two</span>",
            ["one two"],
        ),
    ],
)
def test_removes_hidden_text_and_inline_ads(page, texts):
    assert [block[0] for block in parse_blocks(page)] == texts


def test_tree_can_be_trained_on_custom_labelled_blocks(spark):
    pages_df = _make_pages(spark, LAYOUTS.values())
    link_tree = BlockDecisionTree.train(
        extract_text_blocks(pages_df).withColumn("is_content", col("link_density") == 1)
    )
    assert (
        extract_main_text(_make_pages(spark, [LAYOUTS["semantic"]]), link_tree)
        .first()
        .text
        == "Home About us"
    )


def test_query_extracts_article_from_every_page(spark, data_root):
    expected = []
    for page in spark.read.parquet(str(data_root / "sf0.1/pages.parquet")).collect():
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_texts(spark, str(data_root / "sf0.1")), expected)


def test_handles_edge_case_rows(spark, tree):
    nested_page = f"{'<div>' * 20_000}<article><p>{LONG_TEXT}"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        *[(nested_page, LONG_TEXT)] * 2,
    ]
    cases.append(
        (
            f"</p></div><![x <]><article>&#{'9' * 5000}; cut off<a hre",
            "\N{REPLACEMENT CHARACTER} cut off",
        )
    )
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, ((None, None, page) for page, _ in cases))
    )
    assert_rows(
        extract_main_text(pages_df.withColumn("text", lit(0)), tree),
        [(None, None, text) for _, text in cases],
    )
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()
