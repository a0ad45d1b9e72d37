"""Page text and near-duplicate vectors on small made-up rows."""

import numpy as np
import pytest

from riskflow.llm import near_vectors, page_text

PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><div><p>Welcome to our site</p></div>
<article><h1>Tom &amp; Jerry</h1><p>First <b>bold</b>
 words<p>Second{n}<form><input>Subscribe</form></article><section id="comments"><p>Nice!</p></section><footer>&copy; us</footer></body>"""


def test_main_text():
    assert page_text.main_text(PAGE) == "Tom & Jerry\n\nFirst bold words\n\nSecond{n}"
    assert page_text.main_text("") == "" and page_text.main_text("plain &lt; text") == "plain < text"
    assert page_text.main_text("<p>a<br>b</p><!-- x --><p>c <a hre") == "a b\n\nc"


def test_named_wrappers_keep_their_article():
    story, reply = "A long story about a town by the sea", "<article>Nice!</article>"
    comments = f'<div id="comments">{reply}</div>'
    for inner in (f"<main>{story}</main>", f"<article>{story}</article>", f"<main><article>{story}</article>{comments}</main>"):
        page = f'<div>Hello</div><div class="content-sidebar-wrap">{inner}<div class="sidebar">Links</div></div>{comments}'
        assert page_text.main_text(page) == story
    assert page_text.main_text(f"<div>{story}</div>{comments}") == story


def test_forms_and_named_wrappers_around_the_page():
    story = "A long story about a town by the sea, and about those who live there"
    assert page_text.main_text(f"<body><form id=aspnet><main><p>{story}</p></main></form></body>") == story
    assert page_text.main_text(f"<body><form><div class=menu>Home</div><p>{story}</p><form><input>Go</form></form></body>") == story
    assert page_text.main_text(f'<div class="has-sidebar nav-open"><p>{story}</p><div class="sidebar">Links</div></div>') == story
    assert page_text.main_text(f'<p>{story}</p><form>Subscribe</form><div id="comments">{"I disagree. " * 90}</div>') == story


def test_equal_pages_are_no_template(spark):
    rows = [(n, "http://a.example/x", "<div><p>The only story</p></div>") for n in range(6)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["The only story"] * 6
    assert page_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_site_template_is_removed(spark):
    """Without an article, what recurs on a host goes and what is its own stays."""
    bare = "<body><div><p>Welcome to our site</p></div><div><p>Story {n}</p></div></body>"
    rows = [(n, "http://a.example/x", bare.format(n=n), "h") for n in range(8)] + [(8, "http://b.example/", bare.format(n=8), "h"), (9, None, None, "h"), (9, "", "", "h")]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == 11 and all(r.n_chars == len(r.text) for r in got)
    assert [text[n] for n in range(8)] == [f"Story {n}" for n in range(8)]
    assert text[8] == "Welcome to our site\n\nStory 8" and text[9] == ""


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 64))
    rows = [base[i % 40] + 0.1 * (i // 40) * rng.standard_normal(64) / (1 + i % 3) for i in range(160)]
    rows = [(i, v.tolist(), i % 2, "c") for i, v in enumerate(rows)]
    odd = [(200, None, 0, "c"), (201, [0.0] * 64, 0, "c"), (202, [float("nan")] * 64, 0, "c"), (203, rows[0][1], None, "c"), (204, [], 0, "c"),
           (205, rows[0][1], 0, "c"), (206, [None, 1.0], 0, "c")]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, copies string")).collect()
    usable = [r for r in [*rows, odd[5]]]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in usable])
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(linked, root[None, :], 1 << 40).min(axis=1))
    want = {int(i): (int(n), int(r), bool(i == r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}
    want |= {r[0]: (0, r[0], True) for r in odd if r[0] != 205}
    assert linked.any()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want


def test_vectors_that_share_an_id(spark):
    """One id stands under two labels; its neighbour has links under one of them only."""
    one, two = [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0]
    rows = [(5, one, "a"), (5, one, "b"), (6, [1.0, 0.01, 0.0, 0.0], "a"), (4, two, "b"), (7, two, "b"), (7, two, "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = near_vectors.near_duplicate_vectors(table)
    assert sorted(tuple(r) for r in got.collect()) == [(4, 2, 4, True), (5, 0, 5, True), (5, 1, 5, True), (6, 1, 5, False), (7, 2, 4, False), (7, 2, 4, False)]
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_filters_find_pairs_at_the_threshold():
    rng = np.random.default_rng(5)
    a = rng.standard_normal((1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.standard_normal(a.shape)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * b
    found = [len(np.intersect1d(x, y)) > 0 for x, y in zip(near_vectors.cap_filters(a), near_vectors.cap_filters(b))]
    assert np.mean(found) == pytest.approx(1, abs=0.005)
