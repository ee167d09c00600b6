"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moundline.llm.main_text import LineBlockExtractor, extract_main_text
from moundline.sources.schemas import create_small_dataframe
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import collect_sorted_rows

extract = LineBlockExtractor().extract

BLOCKS = [
    "The headline",
    generate_prose(1, 60),
    "Short.",
    generate_prose(2, 90),
    "The end.",
]
HEAD, ONE, TWO, THREE, FOUR = BLOCKS
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p><p>{FOUR}</p>"
ARTICLE = f"<h1>{HEAD}</h1>{BODY}"
LINKS = "<ul>" + '<li><a href="/a">Somewhere else</a>' * 9 + "</ul>"
NOISE = generate_prose("noise", 25)
ESSAY = generate_prose("essay", 400)

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{LINKS}</nav><main><article><header><h1>{HEAD}</h1>"
    f"</header>{BODY}<footer>{NOISE}</footer></article></main><aside>{ESSAY}</aside>",
    "named classes": f'<div class="cookieBar">{NOISE}</div><div class="page has-sidebar">{ARTICLE}'
    f'<div id="comments"><p>{ESSAY}</p></div></div><div class="site-footer">{NOISE}</div>',
    "meaningless classes": f'<div class="x1">{NOISE}</div><div class="x2">{LINKS}</div>'
    f'<div class="x3">{ARTICLE}</div><div class="x4"><p>{NOISE}</p></div>',
    "no classes": f"<div><p>{NOISE}</p></div><div>{ARTICLE}</div><div>{NOISE}</div>",
    "flat": f"{LINKS}{ARTICLE}{LINKS}<p>{NOISE}</p>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td><p>{NOISE}</table>",
    "line breaks": f"<div>{LINKS}</div><div><b>{HEAD}</b><br>{'<BR/><br>'.join(BLOCKS[1:])}</div>",
    "paragraphs as divisions": "<div>"
    + "".join(f"<div>{b}</div>" for b in BLOCKS)
    + "</div>",
    "headline apart": f'<div class="t"><h1>{HEAD}</h1></div><div class="b">{BODY}</div>',
    "advert inside": f'<div><h1>{HEAD}</h1><p>{ONE}<div class="ad"><p>{NOISE}</p></div><p>{TWO}'
    f"<form>{NOISE}</form><p>{THREE}<p hidden>{NOISE}<p>{FOUR}</div>",
    "wrapped in a form": f'<form action="/"><div>{LINKS}</div><div>{ARTICLE}</div></form>',
    "teasers": f"<div>{ARTICLE}</div><div><article><p>{NOISE}</p></article></div>",
    "replies as articles": f"<article>{ARTICLE}</article><article><p>{ESSAY}</p></article>",
    "title and body classes": f'<div class="post-title"><h1>{HEAD}</h1><p>{ONE}</p></div>'
    f'<div class="post-body"><p>{TWO}<p>{THREE}<p>{FOUR}</div><div><p>{NOISE}</p></div>',
    "unnamed replies": f'<div class="a">{ARTICLE}</div><div class="b">'
    + f'<div class="c"><p>Sam</p><p>{ESSAY}</p></div>' * 9,
    "replies under a heading": f"<article>{ARTICLE}<h3>2 Comments</h3><p>{ESSAY}<p>{NOISE}</article>",
    "split by an advert": f'<div class="a"><h1>{HEAD}</h1><p>{ONE}<p>{TWO}</div>'
    f'<div class="b">{NOISE}</div><div class="a"><p>{THREE}<p>{FOUR}</div>',
    "menu inside": f"<div><h1>{HEAD}</h1><p>{ONE}{LINKS}<p>{TWO}<p>{THREE}<p>{FOUR}</div>",
    "site name as a headline": f'<div class="a"><h1>Site</h1></div><div class="b">{ARTICLE}</div>',
    "sections": f"<div><section><h1>{HEAD}</h1><p>{ONE}<p>{TWO}<p>{THREE}</section>"
    f"<section><p>{FOUR}</section></div>",
    "broken": f"<head><title>{NOISE}</title><script>a='</p><p>'</script><!-- <p>{NOISE} --></div>"
    f'<article title="a > b"><h1>{HEAD}</h1><p><b>{ONE}<p>{TWO}</i><p>{THREE}<p>{FOUR}<a href="',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract(LAYOUTS[layout]).split("\n") == BLOCKS
    assert extract(LAYOUTS[layout].replace("><", ">\n\n  <")).split("\n") == BLOCKS


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<p> 1 &lt;b&gt; 2 < 3\n &amp;amp;&#233;&#x1F600; un<i>bro</i>ken\t<a href=x>link</a>"
    assert extract(page) == "1 <b> 2 < 3 &amp;é😀 unbroken link"


def test_comment_count_below_headline_does_not_truncate_article():
    assert extract(
        f"<article><h1>{HEAD}</h1><p>3 comments</p>{BODY}</article>"
    ).endswith(FOUR)


def test_surge_share_controls_inclusion_of_low_density_blocks():
    page = f"<div><p>{'a' * 100}</p></div><div><p>{'b' * 20}</p></div>"
    assert extract(page) == "a" * 100
    assert (
        LineBlockExtractor(surge_share=0.2).extract(page) == "a" * 100 + "\n" + "b" * 20
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<div>x", "<!--", "</b>", "&#9", "9", "<p>"]
)
def test_pathological_html_takes_linear_time(piece):
    start_time = time.process_time()
    extract("&#" + piece * 100_000)
    assert time.process_time() - start_time < 10


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &x", "<p>", "</p>", "<div>", "</div>", "<td>", "<h1>"]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    schema = {"page_id": "bigint", "html": "string", "text": "string"}
    rows = [(1, None), (2, ""), (3, LINKS), (4, "<p>é" * 50_000), *[(None, "🙂")] * 2]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [(*row, "old") for row in rows], schema)
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == [
        *((page_id, "", 0) for page_id in (1, 2, 3)),
        (4, "\n".join("é" * 50_000), 99_999),
        *[(None, "🙂", 1)] * 2,
    ]
    assert extract_main_text(create_small_dataframe(spark, [], schema)).collect() == []
