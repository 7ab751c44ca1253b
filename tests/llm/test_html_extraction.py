import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    LONG_TEXT,
    count_row_values,
    documents,
    generate_text,
    table,
)
from tests.support import index_by_key, load
from trapline.llm.corpus import read_corpus_table
from trapline.llm.html_extraction import (
    find_max_subarray,
    content_probability,
    extract_main_text,
    fit_weights,
    extract_page_text,
    build_labelled_pages,
    score,
    fit_weights_from_counts,
)
from trapline.llm.html_tokens import tokenize_page
from trapline.llm.queries import page_texts

# All pages in this module are synthetic.
PAGE_SCHEMA = dict(page_id="long", url="string", html="string")
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
ARTICLE_START_HTML = f"<h1>A headline</h1><p>{generate_text(1)} <a href='/x'>a link</a>.</p><h2>Next</h2><ul><li>one<li>two</ul>"
ARTICLE_END_HTML = f"<blockquote>{generate_text(2, 30)}</blockquote><p>End.</p>"
ARTICLE_TEXT = f"A headline\n{generate_text(1)} a link.\nNext\none\ntwo\n{generate_text(2, 30)}\nEnd."
AD_HTML = (
    f"<div class='ad-slot'><div><div><p>{generate_text(3, 20)}</p></div></div></div>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><p>{generate_text(4)}</p><main><article>{ARTICLE_START_HTML}{AD_HTML}
        <aside>{generate_text(5)}</aside>{ARTICLE_END_HTML}<article><p>{generate_text(6, 300)}</p></article></article><p>{generate_text(7)}</p></main>""",
    "named": f"""<div id=cookieNotice><p>{generate_text(4)}</p></div><div class="page with-sidebar"><div>{ARTICLE_START_HTML}{AD_HTML}{ARTICLE_END_HTML}
        </div><div class="sidebar"><p>{generate_text(5)}</p></div><div id="comments"><p>{generate_text(6, 300)}</p></div></div>""",
    "nameless": f"""<div>{generate_text(4, 25)}</div><div>{MENU_HTML}</div><div><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div></div>
        <div>{generate_text(5, 15)}</div><div>{MENU_HTML}<p>{generate_text(6, 12)}</p></div>""",
    "called a story": f"<div id=main><div class=story>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><div><p>{generate_text(6, 80)}</p></div></div>",
    "misnamed": f"<article class=has-comments>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</article><div><p>{generate_text(6, 900)}</p></div>",
    "table in a form": f"<form><table><tr><td>{MENU_HTML}<td>{ARTICLE_START_HTML}{ARTICLE_END_HTML}<td>{MENU_HTML}</table><button>Go</button></form>",
    "commented": f"""<div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><section class="replies"><article><p>{generate_text(6, 300)}</article></section>
        <form><label>Your name</label><textarea>{generate_text(7)}</textarea></form><footer>{generate_text(8)}""",
}


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    input_dfs = (
        read_corpus_table(spark, small_dir, name) for name in ("pages", "documents")
    )
    return fit_weights(build_labelled_pages(*input_dfs))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -9, 2]) == slice(0, 1)


def test_words_score_positive_and_tags_negative(weights):
    tokens = [token for html in LAYOUTS.values() for token in tokenize_page(html)]
    assert all(
        (score(token, content_probability(token, weights)) > 0)
        == (token.kind == "word")
        for token in tokens
    )
    assert (
        weights["box tag"]
        < 0
        < fit_weights_from_counts({})["text tag"]
        < weights["text tag"]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert (
        extract_page_text(LAYOUTS[layout], weights)
        == extract_page_text(LAYOUTS[layout], fit_weights_from_counts({}))
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a \n\t b&nbsp;c </p><p>&lt;d&gt; &amp;amp; &#233;&#x1F415;</p>",
            "a b c\n<d> &amp; é🐕",
        ),
        ("<P title='a > b'>un<B>break</B>able<BR>1 < 2", "unbreakable\n1 < 2"),
        (
            "<title>no</title><script>'<p>no</p>'</script><p>yes<!-- <p>no -->!<style>no",
            "yes!",
        ),
        (
            "<p>shown<span hidden>not <span>this</span> either</span><svg><text>nor</text></svg> too</p>",
            "shown too",
        ),
        ("</div></p>just text", "just text"),
        (
            f"<nav>{MENU_HTML}</nav><article></article><footer>{generate_text(1)}</footer>",
            "",
        ),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep" + "<a b='" * 20_000, "deep"),
    ],
    ids=[
        "spaces",
        "inline",
        "scripts",
        "hidden",
        "stray",
        "no article",
        "reference",
        "deep",
    ],
)
def test_html_parsing_matches_browser_behaviour(weights, html, text):
    assert extract_page_text(html, weights) == text


@pytest.mark.parametrize(
    "html",
    [
        '<article><h1>{}</h1><section id="related-work"><p>{}</p></section><section id="binary-search"><p>{}</section>',
        '<nav>Home</nav><article class="post category-social"><h2>{}</h2><p>{}<p>{}</article><footer>Ours</footer>',
        f"{MENU_HTML}{'<div>{}</div>' * 6}",
        '<article><h1>{}</h1><p>{} <span class="advert">Buy <span>it</span> now</span></p><p>{}</p></article>',
        '<h1>{}</h1><p><span class="search-term">{}</span></p><p>{}</p>',
    ],
    ids=["sections", "category", "boxes as paragraphs", "inline advert", "inline term"],
)
def test_class_keyword_is_a_signal_not_a_hard_filter(weights, html):
    blocks = [generate_text(seed, 10) for seed in range(html.count("{}"))]
    assert extract_page_text(html.format(*blocks), weights) == "\n".join(blocks)


def test_training_labels_override_class_keyword_prior(spark, weights):
    def make_page(seed: int) -> tuple[str, str]:
        blocks = [generate_text(seed + n, 30) for n in range(3)]
        return "<article><p>{}</p><p class=notice>{}</p><p>{}</p></article>".format(
            *blocks
        ), "\n".join(blocks)

    retrained_weights = fit_weights(
        table(spark, dict(html="string", content="string"), map(make_page, range(30)))
    )
    html, content = make_page(99)
    assert (
        extract_page_text(html, retrained_weights)
        == content
        != extract_page_text(html, weights)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <a href=x ' \" <!-- <article> </article> <nav> <h1> &# x".split()
        )
    )
)
def test_malformed_html_does_not_raise(weights, fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text(" ".join(fragments), weights).split("\n")
    )


def test_training_learns_that_articles_can_span_container_tags(spark, weights):
    def make_page(seed: int) -> tuple[str, str]:
        blocks = [
            generate_text(seed, 40),
            "A closing line of six words.",
            "And then one more like it.",
        ]
        return "".join(
            f"<div><div><p>{block}</p></div></div>" for block in blocks
        ), "\n".join(blocks)

    retrained_weights = fit_weights(
        table(
            spark,
            dict(html="string", content="string"),
            [*map(make_page, range(30)), (None, None)],
        )
    )
    html, content = make_page(99)
    assert (
        extract_page_text(html, retrained_weights)
        == content
        != extract_page_text(html, weights)
    )


def test_edge_case_pages_each_produce_one_row(spark, weights):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", f"<p>{LONG_TEXT}"),
        (4, "u", "<p>é🐕"),
        (4, "u", "<p>é🐕"),
    ]
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (3, "u", LONG_TEXT, len(LONG_TEXT)),
        (4, "u", "é🐕", 2),
        (4, "u", "é🐕", 2),
    ]
    assert count_row_values(
        extract_main_text(table(spark, dict(PAGE_SCHEMA, text="string"), rows), weights)
    ) == Counter(expected)
    empty_df = table(spark, PAGE_SCHEMA, [])
    assert not count_row_values(
        extract_main_text(
            empty_df, fit_weights(build_labelled_pages(empty_df, documents(spark, [])))
        )
    )


def test_extracts_sample_articles_with_and_without_semantic_markup(
    spark, medium_dir, weights
):
    def extract_article_text(html: str) -> str:
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(node).split()) for node in text_nodes if node.strip()
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in load(medium_dir, "pages").to_pylist()
    }
    assert index_by_key(page_texts(spark, medium_dir), "page_id", "text") == expected
    for page in load(medium_dir, "pages").to_pylist():
        stripped_html = re.sub(
            r"<(/?)(nav|footer)>",
            r"<\1div>",
            re.sub('</?article>| class="[^"]*"', "", page["html"]),
        )
        assert extract_page_text(stripped_html, weights) == expected[page["page_id"]]
