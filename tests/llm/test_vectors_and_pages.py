"""Operators on vectors, graphs and web pages, compared with brute force.

All vectors, pages and archives in this file are made up for the tests.
"""

from __future__ import annotations

import gzip
import zlib
from itertools import product
from math import prod

import numpy as np
import pytest

from quarry.llm import jobs, main_text, vector_duplicates, warc
from quarry.llm.components import connected_components
from tests.compare import rows_of


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1500)]
    got = connected_components(spark.createDataFrame([*path, *star, (7, 7), (5, None)], "a long, b long")).collect()
    assert {r.id: r.component_id for r in got} == {i: 100 for i in range(101, 401)} | {i: 1000 for i in range(1001, 1500)}


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "MEMBERS", 50 * 16)
    monkeypatch.setattr(vector_duplicates, "SEEKERS", 70 * 16)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(400, 16))
    near = base[:5].repeat(40, axis=0) + rng.normal(size=(200, 16)) * 0.1
    good = [x.tolist() for x in np.concatenate([base, near, base[:30], base[:3] * 1e-12])]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)]
    got = {r.vec_id: r for r in vector_duplicates.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")).collect()}
    x = np.array(good, np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    low = np.arange(len(x))
    for _ in range(len(x)):
        low = np.where(linked, low[None, :], len(x)).min(axis=1)
    assert len(got) == len(rows)
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, low[i], low[i] == i)
    for i in range(len(x), len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_links_found_from_one_end_count_for_both(spark):
    """Pairs of near vectors, and more lists than a vector looks through."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1000, 16))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * 0.2])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = x.astype(np.float32)
    settings = vector_duplicates.Settings(probes=4, list_size=20)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = vector_duplicates.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), settings=settings).collect()
    size = np.bincount([r.component_id for r in got], minlength=len(x))
    linked = (x.astype(np.float64) @ x.T.astype(np.float64) >= 0.95).sum(1) - 1
    assert max(size) == 2 and all(r.n_links == size[r.component_id] - 1 for r in got)
    assert sum(r.n_links for r in got) >= 0.95 * linked.sum() > 500


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(0)
    rows, want, at = [], {}, 0
    for width, count in ((8, 300), (5, 40), (3, 2), (1, 3)):
        base = rng.normal(size=(count, width)) if width > 1 else np.ones((count, 1))
        x = np.concatenate([base, base[: count // 2] + 0.01]).astype(np.float32)
        unit = x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
        for i, n in enumerate((unit @ unit.T >= 0.95).sum(1) - 1):
            want[at + i] = n
        rows += [(at + i, v.tolist()) for i, v in enumerate(x)]
        at += len(x)
    got = vector_duplicates.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.n_links for r in got.collect()} == want


def test_recall_with_thousands_of_lists(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(10_000, 32))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * 0.2]).astype(np.float32)
    unit = x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = sum(int((unit[i : i + 2000] @ unit.T >= 0.95).sum()) for i in range(0, len(x), 2000)) - len(x)
    settings = vector_duplicates.Settings(list_size=4)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = vector_duplicates.similar_vectors(vectors, settings=settings).agg({"n_links": "sum"}).first()[0]
    assert len(x) // settings.list_size > 4096 and linked > 10_000 and 0.9 * linked <= got <= linked


def test_joined_groups_equal_components():
    rng = np.random.default_rng(2)
    low, links = np.arange(500), []
    for _ in range(30):
        a, b = rng.integers(0, 500, (2, 10))
        links += zip(a, b)
        low = vector_duplicates.join(low, a, b)
    want = list(range(500))
    for _ in range(500):
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    assert low.tolist() == want


def test_repeated_vectors_and_vectors_without_an_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (3, [0.0, 1.0])]
    got = vector_duplicates.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert rows_of(got) == {(1, 2, 1, True): 2, (2, 2, 1, False): 1, (None, 0, None, True): 1, (3, 0, 3, True): 1}


def test_no_vectors(spark):
    assert vector_duplicates.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_messages_give_exact_chances():
    """Sum-product on a small tree equals the sum over all labellings."""
    parents = [-1, 0, 1, 1, 0, 4, 4]
    nodes = [main_text.Node(p, f"t{i}", "", None) for i, p in enumerate(parents)]
    odds = [0.0, 0.7, -1.1, 2.0, -0.3, 1.5, -2.2]
    model = main_text.Model({f"tag t{i}": o for i, o in enumerate(odds)}, (0.2, 0.85))
    weight = {}
    for states in product([0, 1], repeat=6):
        s = (0, *states)
        weight[s] = prod(np.exp(odds[i] * s[i]) * (model.becomes[s[parents[i]]] if s[i] else 1 - model.becomes[s[parents[i]]]) for i in range(1, 7))
    want = [sum(w for s, w in weight.items() if s[i]) / sum(weight.values()) for i in range(7)]
    assert model.chances(nodes) == pytest.approx(want)


@pytest.fixture(scope="module")
def model(spark, tables_dir):
    return main_text.train(jobs.table(spark, tables_dir, "pages"))


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<<<>", ""),
        (
            "<html><head><title>No</title><style>p{}</style></head><body><nav><a href='/'>Menu</a></nav><article><h1>A &amp; B</h1>"
            "<p>One <b>bo</b>ld\n line.<br>Next<p>Un&eacute;ven<script>var x='</p>'</script></p><div class='ad'>Buy boots.</div></article>"
            "<section class='comments'><p>First!</p></section><footer>&copy; us</footer></body></html>",
            "A & B One bold line. Next Unéven",
        ),
        ("<body><div class='menu'><a href=x>Home</a></div><main><p>" + "Long text goes on. " * 40 + "</p></main></body>", ("Long text goes on. " * 40).strip()),
    ],
)
def test_main_text_of_small_pages(model, html, text):
    assert main_text.main_text(html, model) == text


LONG = "The ferry left late because of fog, and most of those who waited on the pier went home before noon. " * 2


@pytest.mark.parametrize(
    "html, text",
    [
        ("Plain text.", "Plain text."),
        ("Only <b>inline</b> <i>markup</i>", "Only inline markup"),
        (f"<html><body>{LONG}<br>{LONG}</body></html>", (LONG * 2).strip()),
        (f"<body><div class='menu'><a href=x>Home</a></div>{LONG}<br><br>{LONG}<div class='footer'>2013</div></body>", (LONG * 2).strip()),
        (f"<body><a href=x>Home</a> <a href=y>News</a><hr>{LONG}<hr><a href=z>Next</a></body>", LONG.strip()),
    ],
)
def test_text_outside_any_block(model, html, text):
    assert main_text.main_text(html, model) == text


STORY = f"<article><h1>Fog</h1><p>{LONG}</p>%s<p>{LONG}</p></article>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p class=x'>It wasn't</p>", "It wasn't"),
        ('<img alt="5" tall">', ""),
        ("<p title='a > b'>One</p>", "One"),
        ("<p>Read <a href=/f>this</a> first</p>", "Read this first"),
        (f"<p><a href=/f>{LONG}</a></p>", LONG.strip()),
        ("<p><a href=/f>The pier is closed</a></p>", "The pier is closed"),
        ("<ul><li><a href=/a>The pier</a></li><li><a href=/b>The fog</a></li></ul>", "The pier The fog"),
    ],
)
def test_stray_quotes_and_linked_text_in_an_article(model, html, text):
    want = " ".join(f"Fog {LONG} {text} {LONG}".split())
    assert main_text.main_text("<body><nav><a href=/>Home</a></nav>" + STORY % html + "<footer>2013</footer></body>", model) == want


def test_pages_with_clashing_columns_and_no_pages(spark):
    pages = spark.createDataFrame([("<p>a</p>", 1, 2, 3)] * 2, "html string, `order` int, weight int, seen int")
    for some in (pages, pages.limit(0)):
        found = some.select("order", main_text.extract(some["html"], main_text.train(some)).alias("text"))
        assert {r.text for r in found.collect()} <= {"a", ""}


def test_deep_and_long_pages(model):
    deep = "<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>" + "word " * 100_000 + "</article>"
    assert main_text.main_text(deep, model).endswith("word")


def test_main_text_is_the_article(spark, tables_dir, model):
    """On the sample pages, the article element is what a reader calls the article."""
    for page in jobs.table(spark, tables_dir, "pages").collect():
        read = main_text.Page().read(page.html)
        inside = [" ".join("".join(parts).split()) for at, parts in read.texts if read.labels()[at]]
        assert main_text.main_text(page.html, model) == " ".join(filter(None, inside))


def response(page: str, server: str = "Server: made-up", **headers: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{server}\r\n\r\n{page}".encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2013-05-01T00:00:00Z", **headers}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(http)}\r\n\r\n"
    return b"WARC/1.0\r\n" + head.encode() + http


def test_repeated_server_headers_are_kept():
    facts = warc.derivatives(response("x", "Set-Cookie: a=1\r\nServer: made-up\r\nSet-Cookie: b=2"))[0]["record"]
    assert "sourceHeader-set-cookie: a=1\r\nsourceHeader-server: made-up\r\nsourceHeader-set-cookie: b=2\r\n" in facts


def sent(body: bytes, *server: str) -> list:
    head, _, _ = response("", "\r\n".join(server)).partition(b"Content-Length")
    http = b"HTTP/1.1 200 OK\r\n" + "\r\n".join(server).encode() + b"\r\n\r\n" + body
    return warc.derivatives(head + f"Content-Length: {len(http)}\r\n\r\n".encode() + http)


def chunks(body: bytes, size: int) -> bytes:
    parts = [body[i : i + size] for i in range(0, len(body), size)] + [b""]
    return b"".join(f"{len(p):X};made-up=1\r\n".encode() + p + b"\r\n" for p in parts)


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_bodies_are_decoded(size):
    page = ("<p>Caf&eacute; " + "and more " * 500 + "</p>").encode()
    want = "Café " + ("and more " * 500).strip()
    html = "Content-Type: text/html"
    bare = zlib.compressobj(wbits=-15)
    codings = {"gzip": gzip.compress(page), "deflate": zlib.compress(page), "Deflate": bare.compress(page) + bare.flush(), "identity": page}
    for coding, body in codings.items():
        for records in (sent(body, html, f"Content-Encoding: {coding}"), sent(chunks(body, size), html, f"Content-Encoding: {coding}", "Transfer-Encoding: chunked")):
            assert [r["warc_type"] for r in records] == ["metadata", "conversion"]
            assert records[1]["record"].split("\r\n\r\n", 1)[1] == want
    cut = sent(chunks(codings["gzip"], size)[:-20], html, "Content-Encoding: gzip", "Transfer-Encoding: chunked")
    assert want.startswith(cut[1]["record"].split("\r\n\r\n", 1)[1])


def test_only_text_is_converted(spark):
    kinds = {"image/png": 1, "application/pdf": 1, "text/plain": 2, "application/xhtml+xml; charset=utf-8": 2, "application/json": 2, "": 2}
    for kind, n in kinds.items():
        assert len(sent(b"\x89PNG", f"Content-Type: {kind}")) == n
    assert len(sent(b"x", "Content-Type: text/html", "Content-Encoding: br")) == 1
    assert warc.derive_records(spark.createDataFrame([], "record binary, digest string")).count() == 0


def test_archives_of_another_version(spark, tmp_path):
    records = [response(page).replace(b"WARC/1.0", b"WARC/1.1") for page in ("one", "two", "three")]
    (tmp_path / "a.warc").write_bytes(b"".join(r + b"\r\n\r\n" for r in records))
    derived = warc.derive_records(warc.read_warc(spark, str(tmp_path), "1.1")).where("warc_type = 'conversion'")
    assert sorted(r.record.split("\r\n\r\n")[1] for r in derived.collect()) == ["one", "three", "two"]
    with pytest.raises(Exception, match="Expected WARC/1.0, found WARC/1.1"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_archive_derivatives_round_trip(spark, tmp_path):
    page = "<title>t</title><p>Caf&eacute; <b>o</b>pen</p>\r\n\r\n<script>x</script><p>end"
    rows = [
        (1, response(page, **{"WARC-Payload-Digest": "sha1:MADEUP"}), "kept"),
        (2, response(""), None),
        (3, response("x", **{"WARC-Type": "request"}), None),
        (4, None, None),
        (5, b"", None),
        (6, b"\xff\xfe not a record", None),
    ]
    derived = warc.derive_records(spark.createDataFrame(rows, "page_id long, record binary, note string"))
    found = {(r.page_id, r.warc_type): r for r in derived.collect()}
    assert set(found) == {(p, t) for p in (1, 2) for t in ("metadata", "conversion")}
    text = found[1, "conversion"]
    assert text.note == "kept" and text.refers_to == "<urn:uuid:1>" and text.record.endswith("\r\n\r\nCafé open end")
    facts = found[1, "metadata"].record
    assert "sourceHeader-server: made-up\r\n" in facts and "sourcePayloadDigest: sha1:MADEUP\r\n" in facts
    warc.write_warc(derived, f"{tmp_path}/derived")
    back = [warc.headers_of(r.record.split(b"\r\n\r\n")[0].decode()) for r in warc.read_warc(spark, f"{tmp_path}/derived").collect()]
    assert sorted(h["warc-record-id"] for h in back) == sorted(r.record_id for r in found.values())
    assert {h["warc-block-digest"] for h in back} == {r.digest for r in found.values()}
