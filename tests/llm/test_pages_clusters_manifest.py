"""Page texts, vector clusters and the document manifest against plain-Python versions on made-up rows."""

import hashlib
import html
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import centroids, manifest, pagetext

WORDS = "river stone maple lantern copper meadow harbour violet thunder cedar".split()


def _sentence(r, n):
    return " ".join(r.choices(WORDS, k=n)).capitalize() + "."


# Made-up layouts. Only the names of the first say which part is the article, so the others need the host's votes.
LAYOUTS = {
    "plain.example.com": """<!DOCTYPE html><html><head><title>{title}</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="ad-box">Buy now</div><article>{body}</article>
        <div id="comments"><article><p>{long}</article></div><footer>&copy; us</footer></body></html>""",
    "odd-names.example.com": """<body><div class="k1"><p>{notice}</p></div><div class="k2 post-{n}"><div class="z">{body}</div></div>
        <section class=k3><p>{notice}<form action=x><p>Your name<input name=a></form></section>""",
    "one-form.example.com": """<form id=page><div role=banner>Top</div><main><div class="text">{body}</div></main><div hidden>{long}</div>
        <aside><p>{long}</aside><p class="cookie-notice">{notice}</form>""",
}


@pytest.fixture(scope="module")
def sites():
    r = random.Random(11)
    rows, expected = [], {}
    for host, layout in LAYOUTS.items():
        for n in range(12):
            # the last page of each host is shorter than the notice beside it
            blocks = [_sentence(r, r.randint(30, 60)) for _ in range(4)] if n < 11 else ["Short & <sweet>."]
            body = "<h2>News &amp; more</h2>" + "".join(f"<p>\n {html.escape(b).replace(' ', '  <i>', 1)}</i>" for b in blocks)
            rows.append((len(rows), f"https://{host}/{n}", layout.format(
                title="x", body=body, n=n, notice=_sentence(r, 9), long=_sentence(r, 80)), "h", "v"))
            expected[rows[-1][0]] = "\n".join(["News & more", *blocks])
    return rows, expected


def test_articles_are_cut_out_of_their_pages(spark, sites):
    rows, expected = sites
    odd = [(900, None, "<p>a &lt; b<br>c<p>d", "", ""), (901, "no host", None, "", ""), (902, "http://x.org", "", "", ""),
           (903, "http://x.org", "<nav>all menu</nav>", "", ""), (904, "http://x.org", "1 < 2 <b>&amp; so<script>x", "", ""), rows[0]]
    pages = spark.createDataFrame([*rows, *odd], "page_id long, url string, html string, host string, votes string")
    for limit in (32 << 20, 0):  # the winning paths broadcast, and joined
        got = pagetext.main_texts(pages, broadcast_bytes=limit).collect()
        assert len(got) == len(rows) + len(odd)
        want = expected | {900: "a < b c\nd", 901: "", 902: "", 903: "", 904: "1 < 2 & so"}
        assert {r.page_id: r.text for r in got} == want
        assert all(r.n_chars == len(r.text) for r in got)
    assert pagetext.main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<div>", "<p", "<", "<!--", "<svg>", "</div>", "<li><a href='", "&", "<table><td>", "<b title=\"", "<form>"])
def test_broken_markup_takes_linear_time(piece):
    pagetext.main_text(piece * 200_000 + "end", [], 0.8)


def _clusters(vectors, k, rounds):
    drawn = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centres = [vectors[i] for i in drawn]
    for step in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for i, v in vectors.items()}
        if step < rounds:
            for n in range(len(centres)):
                own = [vectors[i] for i in vectors if found[i][1] == n]
                centres[n] = [sum(x) // len(own) for x in zip(*own)] if own else centres[n]
    return {i: (n, d, hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest()) for i, (d, n) in found.items()}


def test_clusters_agree_with_plain_rounds(spark):
    r = np.random.default_rng(3)
    vectors = {i: (r.normal(size=64) + 3 * (i % 5)).tolist() for i in range(300)}
    vectors |= {300 + i: [1.0] * 64 for i in range(20)}  # equal vectors, also among the first centroids
    odd = [(900, None), (901, [1.0] * 63), (902, [math.nan] * 64), (903, [math.inf] + [0.0] * 63), (904, [None] + [0.0] * 63), (905, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster string")
    got = {row.vec_id: row for row in centroids.cluster(table).collect()}
    want = _clusters({i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}, 16, 3)
    assert {i: (row.cluster, row.distance, row.centroid_sha256) for i, row in got.items()} == want
    assert {row.inertia for row in got.values()} == {sum(d for _, d, _ in want.values())}
    for n in {c for c, _, _ in want.values()}:
        assert {row.cluster_inertia for row in got.values() if row.cluster == n} == {sum(d for c, d, _ in want.values() if c == n)}
    assert centroids.cluster(table.where("vec_id >= 900")).count() == 0
    assert {row.distance for row in centroids.cluster(table.where("vec_id in (1, 2)"), rounds=0).collect()} == {0}


def test_transform_keeps_distances():
    rows = np.random.default_rng(1).integers(-999, 999, (5, 64))
    coefficients = centroids.transform(rows)
    assert ((coefficients[0] - coefficients[1]) ** 2).sum() == 64 * ((rows[0] - rows[1]) ** 2).sum()
    assert (coefficients[:, 0] == rows.sum(1)).all()


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root_and_proofs(digests):
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, at in enumerate(places):
            start = at // 8 * 8
            proofs[leaf].append(("".join(digests[start:at]), "".join(digests[at + 1:start + 8])))
        digests = [_digest("".join(digests[i:i + 8])) for i in range(0, len(digests), 8)]
        places = [at // 8 for at in places]
    return digests[0], proofs


def test_manifest_agrees_with_a_plain_tree(spark):
    sizes = {None: 3, "de": 1, "en": 585, "fr": 8, "é": 9, "pt": 64, **{f"x{i}": 1 for i in range(6)}}  # 12 groups: a root of two heights
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7 % 1009, None if n % 9 == 0 else "s", lang, None if n % 5 == 0 else n, [None, "", "Ünï TEXT", "plain"][n % 4], "x", "y"))
            n += 1
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, digest string, number string")
    received = F.when(F.col("doc_id") % 2 == 0, manifest.lower_cased(F.col("text"))).otherwise(F.col("text"))
    got = {r.doc_id: tuple(r)[1:] for r in manifest.manifest(docs, received).collect()}
    groups = {lang: sorted((r[:5] for r in rows if r[2] == lang), key=lambda r: r[0])
              for lang in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))}
    trees = {lang: _root_and_proofs([_leaf(*r) for r in own]) for lang, own in groups.items()}
    root, above = _root_and_proofs([subroot for subroot, _ in trees.values()])
    for (lang, own), further in zip(groups.items(), above, strict=True):
        for row, proof in zip(own, trees[lang][1], strict=True):
            steps = proof + further
            arrived = row[4] if row[4] is None or row[0] % 2 else row[4].replace("TEXT", "text")
            folded = _leaf(*row[:4], arrived)
            for before, after in steps:
                folded = _digest(before + folded + after)
            assert got[row[0]] == (_leaf(*row), trees[lang][0], root, _digest("".join(b + a for b, a in steps)), folded, folded == root)
    assert 0 < sum(not r[-1] for r in got.values()) < len(rows) / 3


def test_manifest_of_repeated_single_and_no_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    one = (1, "s", "en", 1, "a")
    single = manifest.manifest(spark.createDataFrame([one], schema)).collect()
    assert [tuple(r) for r in single] == [(1, _leaf(*one), _leaf(*one), _leaf(*one), _digest(""), _leaf(*one), True)]
    many = manifest.manifest(spark.createDataFrame([one] * 20 + [(None, None, None, None, None)] * 2, schema)).collect()
    assert len(many) == 22 and all(r.verified for r in many)
    assert manifest.manifest(spark.createDataFrame([], schema)).count() == 0
