"""Vector search, vector groups and URL verdicts against plain-Python versions on made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import topk, urls, vectors
from fleetlens.llm.components import components

SCHEMA = "vec_id long, embedding array<float>, label int, n string, c string"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 8))
    made = [(i, (centres[i % 6] + r.normal(size=8) * (0.05 if i % 2 else 1)).tolist(), i % 3, "x", "y") for i in range(300)]
    made += [(300 + i, made[7][1], 1, "x", "y") for i in range(9)]  # equal vectors
    return made + [(400, None, 1, "", ""), (401, [0.0] * 8, 1, "", ""), (402, [math.nan] * 8, 1, "", ""), (403, [1.0, None], 1, "", ""),
                   (404, made[7][1], None, "", ""), (405, [], 1, "", ""), (None, made[7][1], 1, "", "")]


def _usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def test_vector_groups(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    kept = [(i, np.float32(v).astype(float), k) for i, v, k, *_ in rows if i is not None and k is not None and _usable(v) and any(v)]
    links = {i: [j for j, w, m in kept if j != i and k == m and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98] for i, v, k in kept}
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    got = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    assert len(got) == len(rows) and sum(map(len, links.values())) > 100
    for i, r in got.items():
        if i is not None:
            assert (r.n_links, r.component_id, r.kept) == (len(links.get(i, [])), group.get(i, i), group.get(i, i) == i)


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_top_k(spark, rows, block_rows):
    table = spark.createDataFrame(rows, SCHEMA)
    usable = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows if i is not None and _usable(v)}
    got = topk.top_k(topk.scaled(table), F.col("vec_id") % 25 == 0, k=5, block_rows=block_rows).collect()
    for q in (i for i in usable if i % 25 == 0):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=False)), i) for i, v in usable.items() if i != q)[:5]
        assert sorted((r.rank, -r.score, r.vec_id) for r in got if r.query_id == q) == [(n, *b) for n, b in enumerate(best, 1)]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id, r.score) for r in topk.top_k(topk.scaled(few), F.col("vec_id") == 0).collect()] == [(0, 1, 256 * 512)]
    none = spark.createDataFrame([], SCHEMA)
    assert topk.top_k(topk.scaled(none), F.col("vec_id") == 0).count() == 0
    assert vectors.near_duplicates(none).count() == 0


def test_components_of_long_chains(spark):
    r = random.Random(6)
    nodes = r.sample(range(10**9), 300)
    links = [*zip(nodes[:200], nodes[1:200]), *((nodes[200], n) for n in nodes[201:]), (None, 1), (5, 5)]
    r.shuffle(links)
    got = {x.node: x.component for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: min(nodes[:200]) for n in nodes[:200]} | {n: min(nodes[200:]) for n in nodes[200:]}


def test_url_verdicts(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "com", "/de/")]
    cases = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://org": ("org", "", None, "block"),  # the list has it with a slash
        "x://com/de/#a://b": ("com", "/de/", "com/de/", "block"),
        "http://www.bad.net/p/?b=2&utm_source=q&a=1#top": ("www.bad.net", "/p/", None, "block"),
        "http://bad.net/p?a=1": ("bad.net", "/p", None, "allow"),
        "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    listed = spark.createDataFrame([("https://bad.net/p?a=1&b=2",), (None,), ("https://bad.net/p?a=1&b=2",), ("http://org/",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, rules, listed).collect()}
    assert got == dict(enumerate(cases.values()))
    assert urls.judge(pages, rules, listed.limit(0)).where("listed").count() == 0
    assert urls.judge(pages.limit(0), [], listed).count() == 0


def test_the_filter_has_no_false_misses():
    hashes = np.random.default_rng(0).integers(-2**63, 2**63 - 1, 3000)
    at, masks = urls._places(hashes, 100)
    bits = np.zeros((100, urls.WORDS), np.uint32)
    np.bitwise_or.at(bits, at, masks)
    assert ((bits[at] & masks) == masks).all() and set(np.bitwise_count(masks).ravel()) == {1}
