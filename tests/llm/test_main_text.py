"""Main text of pages: trees of broken markup, choices that fit together, and held-out pages."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tessera.llm import main_text as M


@pytest.fixture(scope="module")
def model():
    return M.fit_page_model()


def blocks(source: str) -> list[tuple[str, str]]:
    nodes = M.Nodes()
    nodes.read(source)
    return [(nodes.words[nodes.parent[i]][0], text) for i, text in enumerate(nodes.text) if text]


def test_broken_markup_gives_its_blocks():
    assert blocks("a<p>b <b>c\n<i>d</b>e<br>f<p>g<ul><li>h<li>i &lt;&amp;&nbsp; j</ul>k") == [
        ("<body", "a"), ("<p", "b c de f"), ("<p", "g"), ("<li", "h"), ("<li", "i <& j"), ("<body", "k"),
    ]
    assert blocks("<script>if (a<b) '<p>no</p>'</SCRIPT >1 < 2<!-- <p>no --><style>x") == [("<body", "1 < 2")]
    assert blocks("<td title='>'>x</p></div></td><select><option>no</select>y<div hidden>no</div>&am") == [("<td", "x"), ("<body", "y"), ("<body", "&am")]
    assert blocks("text <p cla") == [("<body", "text")] and blocks("") == []


def test_the_best_consistent_choice_is_found():
    rnd = np.random.default_rng(3)
    for _ in range(60):
        nodes = M.Nodes(pages=1)
        for i in range(9):
            nodes.add(int(rnd.integers(i)) if i else -1, ("<div",))
        scores = rnd.normal(size=9)
        best = max(
            (c for c in itertools.product([0, 1], repeat=9) if all(c[p] >= c[i] for i, p in enumerate(nodes.parent) if p >= 0)),
            key=lambda c: float(np.dot(c, scores)),
        )
        assert M.consistent(nodes, scores).astype(int).tolist() == list(best)


def test_boosted_trees_learn_a_rule_of_two_features():
    rnd = np.random.default_rng(1)
    rows = rnd.normal(size=(4000, 5)).astype(np.float32)
    truth = (rows[:, 1] > 0.3) ^ (rows[:, 3] < 0)
    trees = M.boost(rows[:3000], truth[:3000].astype(float), trees=30, depth=3)
    assert ((trees.score(rows[3000:]) > 0) == truth[3000:]).mean() > 0.97


def test_held_out_pages_lose_little_and_keep_little_else(model):
    nodes, main = M.made_up_nodes(200, seed=77)
    keep = M.consistent(nodes, model.trees.score(M.features(nodes, model.signs)))
    size = np.array([len(t or "") for t in nodes.text])
    assert size[keep & main].sum() > 0.99 * size[main].sum() and size[keep & main].sum() > 0.98 * size[keep].sum()


# A made-up page with every part that is no main text.
PAGE = """<!DOCTYPE html><html><head><title>Tea</title></head><body class="post-template">
<div class="cookie-notice">We use cookies. <button>OK</button></div>
<header><div class="logo">The Tea Site</div><nav><ul><li><a href="/">Home</a><li><a href="/tea">Tea</a></ul></nav></header>
<div id="wrapper"><div class="entry-content"><h1>How to brew tea</h1>
<p>Boil <em>fresh</em> water, and   warm the pot. Green tea wants cooler water &mdash; about 80&deg;C.
<div class="adsbygoogle ad">Buy our kettle now!</div>
<h2>Steps</h2><ol><li>Add the leaves.<li>Wait three minutes.</ol><p>Enjoy.</p></div>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/a">Coffee</a></li><li><a href="/b">Cocoa</a></li></ul></aside></div>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>I have always brewed it like this, and it tastes wonderful every time.</p></div>
<form>Your comment <textarea>no</textarea></form></section>
<footer>&copy; The Tea Site. All rights reserved.</footer></body></html>"""
TEXT = (
    "How to brew tea Boil fresh water, and warm the pot. Green tea wants cooler water — about 80°C. "
    "Steps Add the leaves. Wait three minutes. Enjoy."
)


def test_pages_keep_rows_and_columns(spark, model):
    rows = [(1, PAGE, "x"), (1, PAGE, None), (2, None, "x"), (3, "", None), (None, "<div>" * 3000 + "deep", "y"), (4, PAGE.replace("Enjoy.", "Long tale. " * 50_000), "z")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    out = M.extract_main_text(pages, model)
    assert out.columns == ["page_id", "html", "text"]
    found = {(r.page_id, r.text) for r in out.where("page_id IS NOT NULL").collect()}
    assert found == {(1, TEXT), (2, ""), (3, ""), (4, TEXT.replace("Enjoy.", ("Long tale. " * 50_000).strip()))}
    assert out.count() == len(rows) and M.extract_main_text(pages.limit(0), model).count() == 0
