"""Common forms of web pages whose main text is easily lost or mixed with other text. All pages are made up."""

from __future__ import annotations

import random
import time

import pytest

from tidemark.llm import page_text
from tidemark.llm.page_text import content, match, parse, texts

ARTICLE = "<p>The river rose by two metres.</p><p>Nobody was hurt.</p>"
LONG = "I think so too, and so does everyone I know. " * 20
PAGES = {
    "the whole page is a form": f'<form id="aspnetForm"><input name="q"><select><option>Sort by date</option></select><div>{ARTICLE}</div></form>',
    "comments are longer than the article": f'<div>{ARTICLE}</div><div id="comments"><p>{LONG}</p></div>',
    "a comment is an article of its own": f'<article>{ARTICLE}</article><article class="comment"><p>{LONG}</p></article>',
    "teasers are articles": f'<article>{ARTICLE}</article><div class="related"><article><p>{LONG}</p></article></div>',
    "a wrapper is named for the comments it has": f'<div class="post has-comments">{ARTICLE}<div class="comments">{LONG}</div></div>',
    "a small form stands beside the article": f"<main>{ARTICLE}<form><label>Your name</label><input></form></main>",
}


@pytest.mark.parametrize("name", PAGES)
def test_only_the_article_is_kept(name):
    page = f"<html><head><title>News</title></head><body>{PAGES[name]}</body></html>"
    assert content(parse(page), set()) == "The river rose by two metres.\n\nNobody was hurt."


def flat_page(chance, n, every=0):
    said = [" ".join(chance.choices(["sun", "rain", "wind", "snow", "fog", "hail"], k=9)) + str(chance.random()) for _ in range(n)]
    return parse("".join(f"<p>{'Advert' + str(i) if every and i % every == 0 else text}</p>" for i, text in enumerate(said)))


@pytest.mark.parametrize("every", [0, 3])
def test_long_flat_pages_align_in_time(every):
    chance = random.Random(1)
    a, b = flat_page(chance, 5_000, every), flat_page(chance, 5_000, every)
    begun = time.perf_counter()
    size, pairs = match(a, b)
    assert time.perf_counter() - begun < 1
    assert len(pairs) == 5_000 and size >= 10_001
    assert sum(x.text == y.text for x, y in pairs) == (len(range(0, 5_000, every)) if every else 0)


def largest_match(a, b):
    """The size of the best match, from comparing all children with each other."""
    if a.label != b.label:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            best[i + 1][j + 1] = max(best[i][j] + largest_match(x, y), best[i][j + 1], best[i + 1][j])
    return 1 + best[-1][-1] + (a.label == "#text" and a.text == b.text)


def test_match_is_the_largest():
    chance = random.Random(2)
    for _ in range(60):
        pages = []
        for _ in range(2):
            parts = [chance.choice(["<p>{}</p>", "<ul><li>{}<li>x</ul>", "<h2>{}</h2>"]).format(chance.choice("abcdef")) for _ in range(8)]
            pages.append(parse("".join(parts)))
        found, pairs = match(*pages)
        assert all(x.label == y.label == "#text" for x, y in pairs)
        assert [id(x) for x, _ in pairs] == [id(t) for t in texts(pages[0]) if any(t is x for x, _ in pairs)]
        assert found == largest_match(*pages)


def mixed_page(chance, n):
    """A page with many equal and half equal parts, so that many matches are equally good."""
    parts = ["<p>{}</p>", "<p>{}</p>", "<ul><li>{}<li>x<li>{}</ul>", "<h2>{}</h2>", "<div><p>{}</p><hr><ul><li>{}</ul></div>"]
    return parse("".join(chance.choice(parts).format(*chance.choices("abcdef", k=2)) for _ in range(n)))


@pytest.mark.parametrize("n", [49, 51, 90])
def test_match_is_the_largest_however_long_the_page(n):
    chance = random.Random(n)
    for _ in range(3):
        a, b = mixed_page(chance, n), mixed_page(chance, n + 3)
        found, pairs = match(a, b)
        assert found == largest_match(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs)


def test_rows_give_the_same_pairs_as_single_comparisons(monkeypatch):
    chance = random.Random(5)
    pages = [(mixed_page(chance, chance.randrange(1, 30)), mixed_page(chance, chance.randrange(1, 30))) for _ in range(60)]
    found = []
    for most in (0, 10**12):
        monkeypatch.setattr(page_text, "MOST_COMPARED_SINGLY", most)
        found.append([(size, [(id(x), id(y)) for x, y in pairs]) for size, pairs in (match(a, b) for a, b in pages)])
    assert found[0] == found[1]
