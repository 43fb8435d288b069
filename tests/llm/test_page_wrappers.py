"""Pages whose main text stands inside of what looks like furniture.  All pages are made up for the tests."""

from __future__ import annotations

import pytest

from platestar.llm import extraction

STORY = "The river rose again last night, and the old bridge was closed."
SIDE = '<div class="sidebar"><p>Other stories of the week, all in one list.</p></div>'


@pytest.mark.parametrize(
    "html",
    [
        f'<div class="content has-sidebar"><p>{STORY}</p></div>',
        f'<div class="page with-sidebar"><div><p>{STORY}</p><p>{STORY}</p></div>{SIDE}</div><p>Hello</p>',
        f'<form action="/"><nav><a href="/">Home</a></nav><div><article><p>{STORY}</p></article></div></form>',
        f"<form><div><p>{STORY}</p></div></form>",
        '<div class="notice"><p>Closed today.</p></div>',
    ],
)
def test_wrappers_keep_their_text(html):
    text = extraction.main_text(html)
    assert text.startswith(("The river", "Closed")) and "Other stories" not in text and "Home" not in text


def test_furniture_stays_out():
    comments = '<div class="comments">' + f"<p>I was there too. {STORY}</p>" * 9 + "</div>"
    assert extraction.main_text(f"<div><p>{STORY}</p></div>{comments}") == STORY
    assert extraction.main_text(f"<article><p>Short.</p></article>{SIDE}") == "Short."
    assert extraction.main_text("<form><label>Name</label><input><button>Send</button></form>") == ""


LINKS = "".join(f'<li><a href="/{i}">Story number {i} of this week, with a long title</a></li>' for i in range(5))


@pytest.mark.parametrize(
    "html",
    [
        f"<main><article><h1>Flood</h1><p>{STORY}</p></article><div><h2>More stories</h2><ul>{LINKS}</ul></div></main>",
        f"<article><div><h1>Flood</h1></div><div>{f'<p>{STORY}</p>' * 8}<ul>{LINKS}</ul></div></article>",
        f"<main><header><h1>Flood</h1></header><div><section>{f'<p>{STORY}</p>' * 4}</section><section><ul>{LINKS}</ul></section></div></main>",
    ],
)
def test_lists_of_links_are_left_out_of_an_article(html):
    text = extraction.main_text(html)
    assert text.startswith(f"Flood {STORY}") and "number" not in text and "More" not in text


def test_a_scored_container_beats_its_neighbours():
    long = f"<div><p>{STORY} It was dark, cold, and late.</p><p>{STORY}</p></div>"
    html = f"<body><table><tr><td>Mon</td><td>9-5</td></tr></table><section>{long}</section><div><p>Call us</p></div></body>"
    assert extraction.main_text(html) == f"{STORY} It was dark, cold, and late. {STORY}"
