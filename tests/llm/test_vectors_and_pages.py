"""Vector links against all pairs, and web pages against their known articles."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from invented_text import prose

from fleetlens.llm.pages import extract_pages, extract_texts
from fleetlens.llm.vectors import near_vectors


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=6) * rng.choice([0.0, 0.15, 0.4])], i % 3) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 6, 1), (302, [float("nan")] * 6, 1), (303, rows[0][1], None), (304, [None] * 6, 0), (305, [1.0, 2.0], 0), (306, [], 0)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=40).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:300]}
    near = {i: [j for j in unit if j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93] for i in unit}
    assert len(got) == len(rows)
    for i in unit:
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        assert (got[i].n_links, got[i].component_id) == (len(near[i]), min(seen))
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(300, 307))


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def page(i: int, body: str) -> str:
    """A made-up page with furniture that varies and a notice that does not."""
    return (f"<!DOCTYPE html><html><head><title>t{i}</title><style>p{{}}</style><script>var a='</p>{i}';</script></head><body class='has-sidebar'>"
            f"<header><h2>Site</h2></header><nav><ul><li><a href='/'>m{i}</a></li></ul></nav><div class='ad-box'>buy {i}</div>"
            f"<div id='content'>{body}<p>Read more of our stories every day.</p></div><aside>side {i}</aside><div class='user-comments'><p>nice {i}</p></div>"
            f"<form>mail {i}<input></form><footer>&copy; {i}</footer></body></html>")


def test_varying_slots_are_content_and_constant_ones_are_not():
    rng = random.Random(1)
    bodies = [f"<h1>Title {i} &amp; more</h1>" + "".join(f"<p><b>Word{rng.random()}<br> and\n text" for _ in range(rng.randint(1, 6))) for i in range(12)]
    texts = extract_texts([page(i, b) for i, b in enumerate(bodies)])
    for i, (body, text) in enumerate(zip(bodies, texts)):
        plain = " ".join(body.replace("</h1>", " ").replace("<h1>", "").replace("<p>", " ").replace("<b>", "").replace("<br>", " ").replace("&amp;", "&").split())
        assert text == plain, i


def test_copies_of_an_article_stay_content(spark):
    html = page(1, "<article><header><h1>Head</h1></header><p>One story.</p><div class='share'>tell all</div></article>")
    rows = [(i, "https://a.example/x", html) for i in range(60)] + [(60, None, None), (61, "nonsense", ""), (62, "http://b.example", "<p>a</div>b<p>c" + "<div>" * 3000 + "d")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(60)} == {"Head One story."}
    assert (got[60], got[61], got[62]) == ("", "", "a b c d")


def test_names_that_only_mention_a_role_lose_no_text():
    story = "<h1>Head</h1><p>A story of several words.</p>"
    whole = "Head A story of several words."
    for html, text in [
            (f"<main class='site-main no-sidebar'>{story}</main>", whole),
            (f"<article class='post comments-open'>{story}</article><div class='widget'>Other</div>", whole),
            (f"<article class='widget'>{story}</article>", whole),
            (f"<div class='content has-sidebar'>{story}</div><div class='left-sidebar'>Other</div>", whole),
            (f"<div class='widget'>{story}</div><div class='sidebar'>Other</div>", whole),
            (f"<article>{story}<section id='related-work'><h2 id='search'>Before</h2><p>Others.</p></section></article>", f"{whole} Before Others."),
            (f"<main>{story}<div id='comments'><article class='comment'>{'I like it. ' * 9}</article></div></main>", whole),
            (f"<article>{story}<div class='related-posts'>{'Another story. ' * 9}</div></article>", whole)]:
        assert extract_texts([html]) == [text], html


@pytest.mark.parametrize("count", [2, 4, 12])
def test_unnamed_template_text_goes_and_varying_text_stays(spark, count):
    """Made-up sites whose elements have no telling names: only their repetition shows the template."""
    rng = random.Random(count)
    rows, expected = [], {}
    for i in range(count):
        story = [prose(rng, 12) for _ in range(rng.randint(1, 6))]
        html = f"<div class='strip'>We value your privacy.</div><div><h2>{i} {story[0]}</h2>" + "".join(
            f"<p>{p}</p>" for p in story[1:]) + "</div><div><p>All rights reserved.</p></div>"
        rows.append((i, f"https://site{count}.example/{i}", html, "x"))
        expected[i] = " ".join([f"{i} {story[0]}", *story[1:]])
    rows += [(100, "https://alone.example/", "<p>We value your privacy.</p>", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")  # the last column clashes
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert found == expected | {100: "We value your privacy.", None: ""}
    assert extract_pages(pages.limit(0)).count() == 0


def test_long_pages_are_matched_in_little_time():
    pages = ["".join(f"<h2>{n} {i}</h2><p>{i * n} words</p>" for i in range(4000 + 500 * n)) for n in (1, 2)]
    start = time.process_time()
    texts = extract_texts(pages)
    assert time.process_time() - start < 5 and [t.count("words") for t in texts] == [4500, 5000]


def test_every_vector_counts_its_links_across_cells_and_copies(spark):
    """Close directions around a circle have partners in the next cell; odd ids repeat the vector before them."""
    angles = np.repeat(np.linspace(0, 2 * np.pi, 90, endpoint=False), 2)
    rows = [(i, [float(np.cos(a)), float(np.sin(a))], "all", i % 7) for i, a in enumerate(angles)]
    unit = np.array([r[1] for r in rows])
    expected = ((unit @ unit.T) / np.outer(*[np.linalg.norm(unit, axis=1)] * 2) >= 0.93).sum(1) - 1
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, links int")
    for pivots, block in ((1, 7), (8, 11), (8, 1024)):
        got = near_vectors(docs, pivots=pivots, block=block).orderBy("vec_id").collect()
        assert [r.n_links for r in got] == expected.tolist() and {r.component_id for r in got} == {0}
