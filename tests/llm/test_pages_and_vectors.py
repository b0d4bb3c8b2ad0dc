"""Operators on web pages, archives and vectors, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import itertools

import numpy as np
import pytest

from starmart.llm import archives, caps, html_text
from starmart.operators.graph import connected_components

PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body class="has-sidebar">
<div id="cookie-notice">We use cookies. Accept our policy now, dear reader.</div>
<header><a href=/>Site</a><h2>Slogan of the site.</h2></header><div class="menu"><a href=1>Home</a> <a href=2>About</a></div>
<div class="content"><h1>Title &amp; more</h1><p>First part with   some&nbsp;words, and <a href=x>a link</a> in it.<p>Short.
<ul><li>one item<li>two items</ul><div class="ad">Buy this now because it is a long advert that goes on.</div>
<p>Last part here, which is <b>fine</b>.</div><aside><p>Other stories that you may like to read some day.</p></aside>
<section id="comments"><article><p>Nice article, I read it with great joy and want to say so.</p></article></section>
<form><label>Name</label><input><textarea>x</textarea>Send us your mail.</form><footer>&copy; 2024 all</footer></body></html>"""


def test_main_text_leaves_the_surroundings(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>Just one line, which was cut off"), (5, "u", "<nav><a>x</a></nav>")]
    found = {r.page_id: r for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text.split("\n") == [
        "Title & more", "First part with some words, and a link in it.", "Short.", "one item", "two items",
        "Last part here, which is fine.",
    ]
    assert [found[k].text for k in (2, 3, 5)] == ["", "", ""]
    assert found[4].text == "Just one line, which was cut off" and found[4].n_chars == 32


def test_cut_is_the_cheapest_labelling():
    draw = np.random.default_rng(3)
    for _ in range(60):
        n = 7
        scores = draw.normal(size=n).round(2).tolist()
        edges = {(a, b): round(float(draw.random()), 2) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5}

        def cost(labels, scores=scores, edges=edges):
            against = sum(abs(s) for s, kept in zip(scores, labels) if kept != (s > 0))
            return against + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        best = min(cost(x) for x in itertools.product([False, True], repeat=n))
        assert cost(html_text.minimum_cut(scores, edges)) == pytest.approx(best)


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    rest = b" 200 - - 0 x.arc " if version == 2 else b" "
    opening = b"%d 0 x\nfields\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(opening) + opening
    for url, block in records:
        out += url.encode() + b" 10.0.0.1 20010203040506 text/html" + rest + b"%d\n" % len(block) + block + b"\n"
    return out


def test_archives_come_back_with_revisits(spark, tmp_path):
    head, page, short = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n", b"caf\xe9\x00\n" * 30, b"tiny"
    rows = [
        (1, bytearray(arc(1, [("http://a/x y", head + page), ("http://b/", head + short)]))),
        (2, bytearray(gzip.compress(arc(2, [("http://c/", head + page), ("http://d/", head + short), ("http://e/", head)])))),
        (3, None), (4, bytearray(b"")), (5, bytearray(b"no archive\n" * 5)),
        (6, bytearray(arc(1, [("dns:a", b"a 10.0.0.1")]))),
    ]
    path = str(tmp_path / "warc")
    archives.convert_arcs(spark.createDataFrame(rows, "archive_id long, content binary").repartition(3), path)
    found = {r.url: r for r in archives.read_warcs(spark, path).collect()}
    assert {u: (r.record_type, r.payload_bytes) for u, r in found.items()} == {
        "http://a/x%20y": ("response", 180), "http://b/": ("response", 4), "http://c/": ("revisit", 180),
        "http://d/": ("response", 4), "http://e/": ("response", 0), "dns:a": ("resource", 10),
    }
    assert found["http://c/"].refers_to_id == found["http://a/x%20y"].record_id
    for url in ("http://a/x%20y", "http://c/"):
        assert found[url].payload_digest == hashlib.sha256(page).hexdigest()
        assert found[url].date == "2001-02-03T04:05:06Z"


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 32))
    rows = [(k, (centres[k % 12] + draw.normal(size=32) * 0.1).tolist(), k % 12 % 3) for k in range(300)]
    rows += [(300 + k, rows[7][1], 1) for k in range(5)] + [(305, rows[7][1], 2), (306, rows[7][1], None)]
    rows += [(307, None, 1), (308, [0.0] * 32, 1), (309, [float("nan")] * 32, 1), (310, [None] * 32, 1), (311, [], 1), (312, [1.0, 0.0], 1)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in caps.near_duplicate_vectors(data).collect()}
    stored = {r.vec_id: r for r in data.collect()}
    sound = [i for i, v, label in rows if label is not None and v and v[0] is not None and np.isfinite(v).all() and any(v)]
    links, root = dict.fromkeys(stored, 0), {i: i for i in stored}
    for a, b in itertools.combinations(sound, 2):
        x, y = (np.array(stored[i].embedding) for i in (a, b))
        if stored[a].label == stored[b].label and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    assert sum(links.values()) > 100
    assert found == {i: (links[i], root[i]) for i in stored}
    assert caps.near_duplicate_vectors(data.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(k * 37 % 101, (k + 1) * 37 % 101) for k in range(60)] + [(500, 501), (7000, 7000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    chain = {k * 37 % 101 for k in range(61)}
    assert found == dict.fromkeys(chain, min(chain)) | {500: 500, 501: 500}
