"""Tests for main text extraction from synthetic sites, with and without semantic markup."""

import random

import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows, create_df
from tidytill.llm.html_templates import (
    Template,
    infer_templates,
    extract_main_text,
    main_text,
    find_valid_class_tokens,
)

PAGES_SCHEMA = "page_id long, url string, html string"
EMPTY_TEMPLATE = Template([], {}, {})


def _make_line(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words))


def _make_unlabelled_page(seed: int) -> tuple[str, str]:
    """Return (HTML, article text) for a page with no semantic markup, so extraction needs the site's template."""
    title = _make_line(seed, 3)
    paragraphs = [_make_line(100 * seed + n, 80) for n in range(seed % 4)] or ["Short."]
    paragraphs += ["A line that several articles share."] * (seed % 4 > 0)
    return (
        f"<table><tr><td><a href=/>Home</a></td><td><div class=c1><h1>{title}</h1><div>Print this page</div>"
        f"{''.join(f'<p>{text}' for text in paragraphs)}</div></td><td>{_make_line(-seed - 50, 12)}</td></tr></table>"
        f"<div><p>{_make_line(999, 300)}</p><p>All rights reserved.</p></div>",
        "\n".join([title, *paragraphs]),
    )


@pytest.mark.parametrize("large", [False, True])
def test_host_template_separates_articles_from_boilerplate(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    cases = [
        (f"https://{'aA'[n % 2]}.example/{n}", *_make_unlabelled_page(n))
        for n in range(1, 13)
    ]
    assert all(main_text(html, EMPTY_TEMPLATE) != text for _, html, text in cases)
    cases += [
        (
            "http://copies.example/",
            "<h1>Same</h1><p>One</p><p>Two</p>",
            "Same\nOne\nTwo",
        )
    ] * 6
    cases += [
        (None, "<p>No host", "No host"),
        ("http://a.example", None, ""),
        ("junk", "", ""),
    ]
    cases += [
        ("http://long.example", "<p>word 🙂" * 20_000, "\n".join(["word 🙂"] * 20_000))
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = with_conflicting_columns(
        create_df(
            spark, [(n, url, html) for n, (url, html, _) in indexed_cases], PAGES_SCHEMA
        )
    )
    expected = [(n, url, text, len(text)) for n, (url, _, text) in indexed_cases]
    assert_rows(extract_main_text(pages_df, infer_templates(pages_df)), expected)


def test_empty_input_returns_no_rows(spark):
    pages_df = create_df(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages_df, infer_templates(pages_df)).collect() == []


@pytest.mark.parametrize(
    "tokens, valid",
    [
        ([1, 3, 9, 4, 3, 4, 2], {1, 2, 3, 4}),
        ([1, 3, 2, 4], {1, 2}),
        ([1, 4, 3, 2], {1, 2}),
        ([1, 3, 4], {3, 4}),
    ],
)
def test_only_ordered_and_nested_classes_are_valid(tokens, valid):
    assert (
        find_valid_class_tokens(
            tokens, Template([[1, 2], [3, 4]], {1: 0, 2: 0, 3: 1, 4: 1}, {})
        )
        == valid
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain 1 < 2 &amp; 3", "plain 1 < 2 & 3"),
        (
            "<p> a\n\t<b>b</b>c &lt;i&gt; &#233;&#x41; &amp;amp;<br>d",
            "a bc <i> éA &amp;\nd",
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT><!-- <p>no --><p title="a>b">yes<style>p{}',
            "yes",
        ),
        (
            "<p>a<span class=ad>b<span>c</span>d</span>e<button>f</button><i hidden>g</i>",
            "ae",
        ),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>Body text</p><div id=sidebar>x</div></div></form>",
            "T\nBody text",
        ),
        (
            "<div><h1>T</h1></div><div class=a><p>The long body</p><ul><li>x<li>y</ul></div>",
            "T\nThe long body\nx\ny",
        ),
        (
            "<header><h1>Site</h1></header><nav>menu</nav><div class=cookie-notice>ok?</div><main><article><header>"
            "<h1>T</h1><p>today</p></header><section><p>one <a href=/x>link</a></p></section><aside>see</aside>"
            "<h2>H</h2><form>Name<input></form><div class=comments><article>a much longer comment</article></div>"
            "</article><p>teaser</p></main><footer>end</footer>",
            "T\none link\nH",
        ),
    ],
    ids=range(9),
)
def test_falls_back_to_markup_heuristics_without_template(html, text):
    assert main_text(html, EMPTY_TEMPLATE) == text


@pytest.mark.parametrize(
    "tag, attributes, is_kept",
    [
        ("p", 'id="3ad9"', True),
        ("p", 'class="css-1ad3f bxAdKq"', True),
        ("h2", 'id="share-prices"', True),
        ("h2", 'id="comments"', False),
        ("h2", 'class="related-stories"', False),
        ("div", 'class="cookieBanner"', False),
        ("div", 'ID="TopAd2"', False),
        ("div", "CLASS=SIDEBAR", False),
        ("div", 'class="Comments_list__3xk9"', False),
        ("div", 'STYLE="DISPLAY: NONE"', False),
    ],
)
def test_boilerplate_detection_ignores_generated_ids_and_class_names(
    tag, attributes, is_kept
):
    html = f"<article><h1>Title</h1><p>The story</p><{tag} {attributes}>More</{tag}></article>"
    assert main_text(html, EMPTY_TEMPLATE) == "Title\nThe story" + "\nMore" * is_kept


def test_parser_handles_malformed_html():
    rng = random.Random(0)
    parts = '<p> </p> <div> </div> <td> <tr> <li> <nav> </nav> <h1> <article> <svg/> <b </> <!-- = " > &# word'.split()
    for _ in range(2_000):
        assert "\n\n" not in main_text(
            " ".join(rng.choices(parts, k=20)), EMPTY_TEMPLATE
        )
