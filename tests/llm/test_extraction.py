"""Test HTML leaf parsing, BiLSTM gradients and main text extraction on unseen pages."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from emberline.llm.extraction.labeller import fit_labeller, extract_main_text
from emberline.llm.extraction.leaves import find_leaves
from emberline.llm.extraction.network import BiLstm, train
from emberline.llm.queries import html_extraction
from tests.llm.corpus import apply_to_texts, read_sample_rows, table

# The article and its surrounding boilerplate are synthetic test data.
ARTICLE_BLOCKS = [
    "The bridge reopens",
    "After two years of repairs, the old bridge carries traffic again, and the ferry can rest.",
    "Engineers replaced every cable & most of the deck, while the towers stayed as they were.",
    "It cost less than planned.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{p.replace('&', '&amp;')}</p>" for p in ARTICLE_BLOCKS[1:]
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/w">Weather</a><li><a href="/s">Sport</a></ul>'
COMMENT_HTML = "<p>I cross it every day and I must say that the new surface is a great deal quieter.</p>"
PAGE_LAYOUTS = [
    f"<header><h1>Town Crier</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article>{COMMENT_HTML}</article></section></main><aside>{COMMENT_HTML}</aside>'
    "<footer><p>Printed in town.</p></footer>",
    f'<div class="cookieNotice"><p>This site stores cookies.</p><button>OK</button></div>'
    f'<div id="top-menu">{NAV_LINKS_HTML}</div><div class="entry-content">{ARTICLE_HTML}</div>'
    f'<div class="comment-list"><div class="comment">{COMMENT_HTML}</div></div><div id="foot">Fin</div>',
    f'<article>{ARTICLE_HTML.replace("</p>", "</p><div class=ad>Cheap boats for sale.</div>", 1)}'
    f"<form><label>Get our letter</label><input></form><aside>{COMMENT_HTML}</aside></article>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div><div>© Town Crier</div>",
    f"<html><body>{ARTICLE_HTML}</body></html>",
]
render_page = f"<nav>{NAV_LINKS_HTML}</nav>{{}}<aside>{COMMENT_HTML}</aside><footer>Printed in town.</footer>".format
NESTED_ARTICLE_HTML = ARTICLE_HTML.replace("<p>", "<div><div><p>").replace(
    "</p>", "</p></div></div>"
)
MISLEADING_LAYOUTS = {
    "topic classes": render_page(
        f'<article class="post tag-social category-legal">{ARTICLE_HTML}</article>'
    ),
    "state classes": f'<div class="has-sidebar nav-closed">{render_page(f"<article>{ARTICLE_HTML}</article>")}',
    "utility classes": render_page(
        f'<main class="flex overflow-hidden">{ARTICLE_HTML}</main>'
    ),
    "page in a form": f"<form>{render_page(f'<div id=content>{ARTICLE_HTML}</div>')}</form>",
    "boxed paragraphs": render_page(f"<article>{NESTED_ARTICLE_HTML}</article>"),
    "inline advert": render_page(
        f'<article>{ARTICLE_HTML}<ins class="ad">Cheap boats for sale.</ins></article>'
    ),
}


@pytest.fixture(scope="module")
def extract(spark):
    labeller = fit_labeller(table(spark, [(None,)], "html string"))
    return lambda pages: apply_to_texts(
        spark, pages, lambda html: extract_main_text(html, labeller)
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c<br>d<P>e\n\t f&nbsp;", ["a bc d", "e f"]),
        (
            '<title>t</title><script>"</p><p>"</script>a<!-- <p>x --><style>p{}</STYLE>b',
            ["ab"],
        ),
        (
            '<p title="1 > 0">1 < 2 &lt;p&gt; &#233;&amp;amp;</p></div>x',
            ["1 < 2 <p> é&amp;", "x"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<script>open", ["a", "b", "c", "d"]),
        ("<div>" * 50_000 + "<b>" * 50_000 + "</i>" * 50_000 + "deep", ["deep"]),
        (
            "<p>a<i hidden>x<i>y</i><b>z</i>b<input hidden>c<i hidden>x<p>d",
            ["abc", "d"],
        ),
        (
            '<p>a<i class="hidden-xs">b</i><i class="x hidden">x</i><i id=hidden>c</i>',
            ["abc"],
        ),
        (
            "<x-box><p><x-time>a</x-time> b</p>c <x-tag>d</x-tag> e</x-box>f",
            ["a b", "c d e", "f"],
        ),
        (
            '<p>a <span class="ad">x</span>b<video><p>x</video><a class="ad-hoc">c</a>',
            ["a bc"],
        ),
    ],
    ids="inline skipped references unclosed deep hidden shown custom unread".split(),
)
def test_find_leaves_returns_text_blocks(html, blocks):
    assert [leaf.text for leaf in find_leaves(html)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(*(5 * w.astype(float) for w in BiLstm.random(3, 2, rng).weights()))
    vectors = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.random(9) < 0.5

    def compute_loss() -> float:
        logits = network.logits(vectors, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients = network.gradients(vectors, lengths, labels)
    for weight, gradient in zip(network.weights(), gradients, strict=True):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_predictions_use_bidirectional_context():
    def make_example(first: int, last: int):
        vectors = np.array([[1, first, 0], *[[1, 0, 0]] * 6, [1, 0, last]], np.float32)
        return vectors, np.full(8, first and last)

    examples = [make_example(first, last) for first in (0, 1) for last in (0, 1)]
    network = train(examples, seed=0, updates=150)
    for vectors, labels in examples:
        assert list(network.logits(vectors, np.array([8])) > 0) == list(labels)


def test_extracts_article_from_unseen_layouts(extract):
    assert extract(PAGE_LAYOUTS) == ["\n".join(ARTICLE_BLOCKS)] * len(PAGE_LAYOUTS)


def test_extracts_article_despite_misleading_markup(extract):
    texts = dict(
        zip(MISLEADING_LAYOUTS, extract([*MISLEADING_LAYOUTS.values()]), strict=True)
    )
    assert texts == dict.fromkeys(MISLEADING_LAYOUTS, "\n".join(ARTICLE_BLOCKS))


def test_keeps_sections_with_boilerplate_like_ids_or_classes(extract):
    titles = [
        "Social impact",
        "Legal background",
        "Binary search",
        "Related work",
        "Discussion",
    ]
    titles += [
        "Side effects",
        "Cookie recipes",
        "Rail links",
        "Market share",
        "Immune responses",
    ]
    titles += [
        "Ad hoc networks",
        "Normal form",
        "Hidden costs",
        "Foot care",
        "Header files",
    ]
    templates = [
        '<section id="{0}"><h2>{1}</h2><p>{2}</p></section>',
        '<h2 id="{0}">{1}</h2><p>{2}</p>',
        '<div id="on-{0}"><h3>{1}</h3><p>{2}</p></div>',
        '<h2>{1}</h2><pre><code><span class="hljs-comment comment">{2}</span></code></pre>',
    ]
    expected = {}
    for title, template in product(titles, templates):
        section = template.format(
            title.lower().replace(" ", "-"), title, ARTICLE_BLOCKS[1]
        )
        expected[render_page(f"<article>{ARTICLE_HTML}{section}</article>")] = (
            "\n".join([*ARTICLE_BLOCKS, title, ARTICLE_BLOCKS[1]])
        )
    assert dict(zip(expected, extract([*expected]), strict=True)) == expected


def test_drops_elements_with_boilerplate_hints_and_content(extract):
    widgets = [
        f'<div class="jp-related"><h3>More</h3>{NAV_LINKS_HTML}</div>',
        '<div class="dfp-ad"><a href="/buy">Cheap boats for sale.</a></div>',
        f'<div class="share-icons">{NAV_LINKS_HTML}</div>',
    ]
    pages = [
        render_page(f"<article>{ARTICLE_HTML}{widget}</article>") for widget in widgets
    ]
    pages.append(
        render_page(
            f'<article>{ARTICLE_HTML}</article><div id="vanilla-comments">{COMMENT_HTML * 2}</div>'
        )
    )
    assert extract(pages) == ["\n".join(ARTICLE_BLOCKS)] * len(pages)


def test_handles_null_empty_and_long_pages(extract):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 3000}</article><footer>The end</footer>"
    pages = [None, "", f"<nav>{NAV_LINKS_HTML}</nav>", long_page, long_page]
    assert extract(pages) == ["", "", "", *["\n".join(ARTICLE_BLOCKS * 3000)] * 2]
    assert extract([None]) == [""] and extract([]) == []


def test_sample_data_matches_reference(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(unescape(re.sub("<br?>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, texts))

    large_sample_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    pages = read_sample_rows(large_sample_dir, "pages", "page_id", "url", "html")
    expected = {
        (page_id, url, text := extract_article_text(html), len(text))
        for page_id, url, html in pages
    }
    assert (
        len(
            expected
            - set(map(tuple, html_extraction(spark, large_sample_dir).collect()))
        )
        == 0
    )
