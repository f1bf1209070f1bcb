import html
import random
import re

import pytest
from pyspark.sql.functions import lit

from depotbooks.llm import queries
from depotbooks.llm.main_text import (
    UNMARKED,
    find_best_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from depotbooks.llm.markup import LINKED_WORDS, WORDS
from tests.llm.made_up import generate_prose

ARTICLE_TEXT = generate_prose(1, 40)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/c'>Contact</a></ul>"

# Pairs of (synthetic HTML page, expected main text).
CASES = [
    (None, ""),
    ("", ""),
    (f"<nav>{MENU_HTML}</nav><footer>All rights reserved</footer>", ""),
    ("no markup, and 1 < 2 > 0", "no markup, and 1 < 2 > 0"),
    (
        "<article><h1>A</h1><p>b&amp;c &#233;&#x41;\n  d<br>e</p><p>f<b>g</b>h</p></article>",
        "A b&c éA d e fgh",
    ),
    (
        "<ARTICLE><P title='a > b'>&lt;p&gt; &amp;lt;<!-- <p>not this</p> --></ARTICLE>",
        "<p> &lt;",
    ),
    (
        f"<title>No</title><script>x = '</p><p>no';</script><style>p {{}}</style><p>{ARTICLE_TEXT}<script>never closed",
        ARTICLE_TEXT,
    ),
    (
        f"<article><p>{ARTICLE_TEXT}<div class='ad-slot'>Buy <div>it</div> now</div><p>End.</article>",
        f"{ARTICLE_TEXT} End.",
    ),
    (
        f"<article><p class=cookie-notice>We use cookies<p>{ARTICLE_TEXT}<form><input>Sign up</form></article>",
        ARTICLE_TEXT,
    ),
    (
        f"<main><article>Brief.</article><div id=comments><article>{ARTICLE_TEXT}</article></div></main>",
        "Brief.",
    ),
    (
        f"<div>{generate_prose(2, 300)}</div><article><p>Brief.</p></article><aside>{ARTICLE_TEXT}</aside>",
        "Brief.",
    ),
    (
        f"<body class='sidebar-left'><form><main><p>{ARTICLE_TEXT}</p><p hidden>No</p></main></form>",
        ARTICLE_TEXT,
    ),
    (
        f"<div>{MENU_HTML}</div><div><h2>Top</h2><p>{ARTICLE_TEXT} <a href=x>link</a></div><div>Legal</div>",
        f"Top {ARTICLE_TEXT} link",
    ),
    (
        f"<form><div class='sidebar-layout'><article>{ARTICLE_TEXT}</article><div class=sidebar>More</div></div></form>",
        ARTICLE_TEXT,
    ),
    (f"<div id=comments><article>{ARTICLE_TEXT}</article></div>", ""),
    (
        f"<header><h1>Site</h1></header><article><header><h1>A <i>b</i></h1>By Jo</header>{ARTICLE_TEXT}",
        f"A b {ARTICLE_TEXT}",
    ),
    (
        f"<article><p>{ARTICLE_TEXT}<table><tr><td>1<td>2</table><ul><li><a href=x>3</a></ul></article>",
        f"{ARTICLE_TEXT} 1 2 3",
    ),
    ("<article>" + "<div><p>word " * 50_000, " ".join(["word"] * 50_000)),
    ("<p>big &#" + "9" * 5000 + '; <a href="cut off', "big \N{REPLACEMENT CHARACTER}"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return lambda html_pages: spark.createDataFrame(
        list(enumerate(html_pages)), "page_id bigint, html string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def weights(pages):
    template = "<body><nav>{menu}</nav><div>🙂 Teaser</div><article><h2>Hi</h2><p>{story}</p></article><div>End</div>"
    return fit_weights(
        label_by_markup(
            pages(
                [
                    template.format(menu=MENU_HTML, story=generate_prose(seed, 50))
                    for seed in range(30)
                ]
            )
        )
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_region_is_maximum_sum_subarray(seed):
    scores = random.Random(seed).choices(range(-6, 6), k=30)
    assert sum(scores[find_best_region(scores)]) == max(
        sum(scores[start:end]) for start in range(31) for end in range(31)
    )


def test_ties_resolve_to_first_region():
    assert find_best_region([2, -5, 2]) == slice(0, 1)


def test_word_weights_are_positive_and_tag_penalties_reflect_labels(weights):
    assert all(
        (weight > 0) == (kind in (WORDS, LINKED_WORDS))
        for (_, kind), weight in weights.items()
    )
    assert (
        weights[UNMARKED, "div"]
        < weights[UNMARKED, "section"]
        < weights[UNMARKED, "li"]
        < weights[UNMARKED, "p"]
    )


def test_extracts_main_text_from_edge_case_pages(pages, weights):
    input_df = pages([page for page, _ in CASES] * 2).withColumns(
        {"TEXT": lit(1), "a.b": lit(None).cast("string")}
    )
    result_df = extract_main_text(input_df, weights)
    assert result_df.columns == ["page_id", "html", "a.b", "text"]
    assert [row.text for row in result_df.collect()] == [text for _, text in CASES] * 2


def test_falls_back_to_priors_without_labelled_pages(pages):
    priors = fit_weights(label_by_markup(pages([])))
    assert extract_main_text(pages([]), priors).collect() == []
    assert (
        extract_main_text(
            pages([f"<div>{MENU_HTML}</div><div><p>{ARTICLE_TEXT}</div>"]), priors
        )
        .first()
        .text
        == ARTICLE_TEXT
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir, sample_column):
    expected = {
        page_id: " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
                )
            ).split()
        )
        for page_id, page_html in sample_column("pages", "html").items()
    }
    actual = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
