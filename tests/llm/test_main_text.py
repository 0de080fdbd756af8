"""Tests for main-text extraction on layouts not seen during training. All pages here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flintmill.llm import queries
from flintmill.llm.main_text.decoding import decode
from flintmill.llm.main_text.dom import Forest
from flintmill.llm.main_text.extraction import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
)
from flintmill.llm.main_text.node_features import compute_node_features
from flintmill.llm.main_text.practice_pages import practice_page
from tests.llm.support import collect_by_id, make_corpus, prose
from tests.support import get_physical_plan, read_rows

TITLE = prose(0, 7)
LINES = [
    f"{prose(seed, size)}." for seed, size in enumerate([45, 2, 80, 17, 30], start=1)
]
MENU = "".join(f'<li><a href="/{n}">{prose(n, 1)}</a></li>' for n in range(6))

# Each @ is a placeholder for boilerplate text that is not part of the article.
LAYOUTS = {
    "semantic tags": """
        <header><a href=/>@</a><nav><ul>{menu}</ul></nav></header><div id=cookie-bar>@ <button>OK</button></div>
        <main><article><h1>{title}</h1>{first}<aside><p>@</p></aside>{rest}</article>
        <section id=comments><h2>@</h2><article><p>@</p></article><article><p>@</p></article></section></main>
        <aside><h3>@</h3><p>@</p><p>@</p></aside><footer><p>@</p></footer>""",
    "class names": """
        <div class="page has-sidebar"><div id=masthead><p>@</p></div><ul class=mainMenu>{menu}</ul>
        <div class=row><div class="col sidebar"><p>@</p><p>@</p></div><div class="col post"><h1>{title}</h1>
        <div class=entry-content>{first}<div class="ad-slot">@</div>{rest}</div>
        <div class=comment-list><div class=comment><b>@</b><p>@</p></div></div></div></div>
        <div class=site-footer>@</div></div>""",
    "meaningless names": """
        <div class=a1><ul>{menu}</ul></div><div class=a2>@</div>
        <div class=a3><div class=a4><h1>{title}</h1>{first}{rest}</div><div class=a5><p>@</p><ul>{menu}</ul></div></div>
        <div class=a6><div class=a7><a href=/>ann</a><p>@</p></div>
        <div class=a7><a href=/>bo</a><p>@</p></div></div>
        <div class=a8>&copy; @</div>""",
    "a layout table": """
        <TABLE><TR><TD COLSPAN=3>@<TR><TD><UL>{menu}</UL><TD><H1>{title}</H1>{first}{rest}<TD><P>@
        <TR><TD COLSPAN=3>&copy; @</TABLE>""",
    "one form around all": """
        <form id=aspnetForm><input type=hidden><div role=navigation><ul>{menu}</ul></div>
        <div role=main><h1>{title}</h1>{first}{rest}</div><div role=contentinfo>@</div></form>""",
    "clutter inside the article": """
        <article><header><h1>{title}</h1></header><div class=share-buttons><a href=/>@</a></div><section>{first}</section>
        <p class=advert>@</p><form><p>@</p><input></form><div style="display: none">@</div><section>{rest}</section>
        <footer>@</footer><div id=comments><p>@</p><p>@</p><p>@</p></div></article>""",
    "nothing else": "<h1>{title}</h1>{first}{rest}",
}


def render_page(layout):
    first, rest = (
        "".join(f"<p>{line}</p>" for line in lines) for lines in (LINES[:2], LINES[2:])
    )
    template = re.sub("@", lambda match: f"{prose(match.start(), 25)}.", layout)
    body = template.format(menu=MENU, title=TITLE, first=first, rest=rest)
    return f"<!DOCTYPE html><html><head><title>x</title><script>a='</p><p>b'</script></head><body>{body}</body></html>"


def run_extraction(spark, trees, pages):
    return collect_by_id(
        extract_main_text(make_corpus(spark, pages), trees, html_column="text"), "text"
    )


def extract_text_blocks(page):
    return list(filter(None, Forest.of([page]).texts))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(spark, trees, layout):
    assert run_extraction(spark, trees, [render_page(LAYOUTS[layout])])[0].split(
        "\n"
    ) == [TITLE, *LINES]


def test_block_precision_and_recall_on_held_out_pages(spark, trees):
    pages, texts = zip(*map(practice_page, range(50_000, 50_400)))
    actual, expected = (
        {*"\n".join(lines).split("\n")}
        for lines in (run_extraction(spark, trees, pages), texts)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_handles_edge_case_pages_without_shuffle(spark, trees):
    paragraphs = [f"{prose(seed, 12)}." for seed in range(5000)]
    expected = {
        None: "",
        "": "",
        "<<>><": "<<>><",
        f"<nav><ul>{MENU}</ul></nav><footer>{LINES[0]}</footer>": "",
        LINES[0]: LINES[0],
        "<div>" * 5000 + f"<p>{LINES[0]}": LINES[0],
        "<article><p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    assert run_extraction(spark, trees, list(expected)) == list(expected.values())
    assert "Exchange" not in get_physical_plan(
        extract_main_text(make_corpus(spark, [""]), trees, "text")
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p> a&amp;b &#x41;&nbsp;&lt;i&gt;\n\t&#146;s <i>wo</i>rd </p>",
            ["a&b A <i> ’s word"],
        ),
        ("<p><b>one<br><p>two<br>lines<br> <br>three", ["one", "two lines", "three"]),
        ("<ul><li>a<li>b<ol><li>c</ol>d</ul>e<hr>f", ["a", "b", "c", "d", "e", "f"]),
        ("<b><div>a</b>b</div></span></div>c", ["ab", "c"]),
        (
            "a<!-- <p>b --><style>c</style><noscript><p>d</p></noscript><span hidden>e</span><![if x]>f",
            ["af"],
        ),
    ],
)
def test_text_blocks_match_browser_rendering(page, blocks):
    assert extract_text_blocks(page) == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <h1> </h2> <br> <svg> x & < <![".split()
        )
    )
)
@settings(deadline=None)
def test_arbitrary_markup_produces_valid_tree_and_finite_features(tokens):
    forest = Forest.of(["".join(tokens)] * 2)
    assert (forest.end <= forest.end[forest.parent]).all()
    assert (forest.above(np.ones(len(forest.end))) == forest.depth + 1).all()
    first, second = np.hsplit(compute_node_features(forest), 2)
    assert np.isfinite(first).all() and (first == second).all()


@pytest.mark.parametrize("seed", range(10))
def test_decode_matches_brute_force_optimum(seed):
    forest = Forest.of(["<div><p>a<p>b</div><div>c</div>", "d"])
    margins = np.random.default_rng(seed).normal(size=len(forest.parent))
    masks = map(np.array, product([False, True], repeat=len(margins)))
    best_mask = max(
        (mask for mask in masks if (mask <= mask[forest.parent]).all()),
        key=lambda mask: margins @ mask,
    )
    assert decode(forest, margins).tolist() == best_mask.tolist()


def test_fit_extractor_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="without pages"):
        fit_extractor(generate_synthetic_pages(spark, 0))


def test_query_returns_article_text_for_every_page(spark, sample_dir):
    expected = {}
    for page in read_rows(sample_dir, "pages"):
        parts = re.split(
            "<p>|<h1>", re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in queries.page_main_text(spark, sample_dir).collect()
    } == expected
