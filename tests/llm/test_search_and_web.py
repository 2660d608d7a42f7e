"""Vector search, URL rules and revisits, each against a plain loop over all rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
from corpus_samples import table, text_or_none
from pyspark.sql import functions as F

from revplan.llm import queries
from revplan.llm.neighbours import TABLES, nearest_pairs, nearest_vectors, pairs_to_probe
from revplan.llm.revisits import PERMITTED_HEADERS, resolve_revisits
from revplan.llm.url_rules import GlobAutomaton, UrlRule, judge_urls


def nearest(vectors: dict[int, list[float]], query: int, count: int = 20) -> list[tuple[float, int]]:
    scores = [(-float(np.dot(np.array(vectors[query], float), np.array(v, float))), k)
              for k, v in vectors.items() if k != query and len(v) == len(vectors[query])]
    return [(-s, k) for s, k in sorted(scores)[:count]]


def usable(vector: object) -> bool:
    if vector is None:
        return False
    values = np.array([np.nan if x is None else x for x in vector], float)
    return bool(np.isfinite(values).all() and values.any())


def test_neighbours_of_a_table(spark, sample_dirs):
    for name in ("sf0.01", "odd"):
        rows = table(sample_dirs[name], "embeddings")
        vectors = {k: list(v) for k, v in zip(rows["vec_id"], rows["embedding"], strict=True) if usable(v)}
        found: dict[int, list] = {}
        for r in queries.embedding_neighbours(spark, sample_dirs[name]).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append(r)
        asked = [k for k in vectors if k % 20 == 0]
        assert sorted(found) == sorted(asked)
        hits = 0
        for query in asked:
            own = found[query]
            assert [r["rank"] for r in own] == list(range(1, 21))
            assert sorted(own, key=lambda r: (-r["score"], r["vec_id"])) == own
            assert all(r["vec_id"] != query for r in own)
            exact = {r["vec_id"]: np.dot(np.array(vectors[query], float), np.array(vectors[r["vec_id"]], float)) for r in own}
            assert all(abs(r["score"] - exact[r["vec_id"]]) < 1e-9 for r in own)
            hits += len({r["vec_id"] for r in own} & {k for _, k in nearest(vectors, query)})
        assert hits / (20 * len(asked)) >= 0.9


def test_neighbours_among_uneven_lengths(spark):
    """One very long vector, a few long ones, or lengths spread widely: the largest inner products are found."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    unit = centres[rng.integers(0, 40, 3_000)] + rng.normal(size=(3_000, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    one, few = np.ones(3_000), np.ones(3_000)
    one[7], few[::60] = 10, 10
    for lengths in (one, few, rng.lognormal(0, 0.5, 3_000)):
        vectors = unit * lengths[:, None]
        rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
        found: dict[int, set] = {}
        for r in nearest_vectors(rows, F.col("vec_id") % 20 == 0).collect():
            found.setdefault(r["query_id"], set()).add(r["vec_id"])
        scores = vectors[::20] @ vectors.T
        scores[np.arange(150), np.arange(0, 3_000, 20)] = -np.inf
        best = np.argsort(-scores, axis=1)[:, :20]
        assert all(len(found[20 * i]) == 20 for i in range(150))
        assert sum(len(found[20 * i] & set(row)) for i, row in enumerate(best.tolist())) / best.size >= 0.9


def test_pairs_of_axes_come_nearest_first():
    vectors = np.random.default_rng(5).normal(size=(20, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    every = nearest_pairs(vectors, 0, 256)
    assert all(len(set(zip(*pairs, strict=True))) == 256 for pairs in zip(*every, strict=True))
    for count in (1, 7, 60):
        for few, all_of_them in zip(nearest_pairs(vectors, 0, count), every, strict=True):
            assert np.array_equal(few, all_of_them[:, :count])


def test_larger_tables_are_searched_in_a_smaller_share():
    """The share of vectors that a query is compared with falls as the table grows, while it still finds its nearest."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(100, 64))
    every = centres[rng.integers(0, 100, 32_000)] + 1.5 * rng.normal(size=(32_000, 64))
    every /= np.linalg.norm(every, axis=1, keepdims=True)
    shares = []
    for size in (2_000, 8_000, 32_000):
        vectors, asked = every[:size], every[:50]
        scores = asked @ vectors.T
        scores[np.arange(50), np.arange(50)] = -np.inf
        best = np.argsort(-scores, axis=1)[:, :20]
        met = np.zeros((50, size), bool)
        for table in range(TABLES):
            held = np.stack(nearest_pairs(vectors, table, 1))[:, :, 0]
            looked = np.zeros((50, 128, 128), bool)
            looked[pairs_to_probe(asked, table, scores[np.arange(50), best[:, -1]])] = True
            met |= looked[:, held[0], held[1]]
        assert np.take_along_axis(met, best, 1).mean() >= 0.9
        shares.append(met.mean())
    assert shares[1] < 0.8 * shares[0] and shares[2] < 0.8 * shares[1]


def test_far_vectors_change_no_ranking(spark, monkeypatch):
    """A query finds the same neighbours, however many other vectors the table holds far from it."""
    monkeypatch.setattr("revplan.llm.neighbours.LONGEST", 1)
    rng = np.random.default_rng(8)
    near = rng.normal(size=64) + 1.2 * rng.normal(size=(400, 64))
    far = rng.normal(size=(8_000, 64))
    far -= np.outer(far @ near.mean(axis=0), near.mean(axis=0)) / (near.mean(axis=0) ** 2).sum() * 1.5
    found = []
    for vectors in (near, np.vstack([near, far])):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        rows = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
        asked = (F.col("vec_id") < 400) & (F.col("vec_id") % 20 == 0)
        found.append({(r["query_id"], r["rank"], r["vec_id"]) for r in nearest_vectors(rows, asked).collect()})
    assert len(found[0]) == 400 and found[0] == found[1]


def test_neighbours_fill_every_ranking(spark, monkeypatch):
    """All candidates are ranked if there are no more than asked for, however far they are."""
    monkeypatch.setattr("revplan.llm.neighbours.LONGEST", 1)
    vectors = np.random.default_rng(4).normal(size=(21, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = nearest_vectors(rows, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in found) == [(q, v) for q in (0, 20) for v in range(21) if v != q]


def test_neighbours_of_odd_vectors(spark):
    """Copies beyond the count, several dimensions and lengths, and vectors that take no part."""
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [1.0, None]), (104, [float("nan"), 1.0]), (105, [float("inf"), 1.0]),
           (None, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 4.0]), (2, [-1.0, 0.0]), (3, [1.0, 2.0, 2.0]), (20, [2.0, 2.0, 1.0])]
    odd += [(k, [0.0, 2.0]) for k in range(40, 70)]
    docs = spark.createDataFrame([(k, v, "x", 1.0) for k, v in odd], "vec_id long, embedding array<double>, bucket string, score double")
    found: dict[int, list] = {}
    for r in nearest_vectors(docs, F.col("vec_id") % 20 == 0, count=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found[0] == [(1, 3.0), (40, 0.0), (41, 0.0), (42, 0.0), (43, 0.0)]
    assert found[20] == [(3, 8.0)]
    assert found[40] == [(1, 8.0), (41, 4.0), (42, 4.0), (43, 4.0), (44, 4.0)]
    assert found[60][1:] == [(40, 4.0), (41, 4.0), (42, 4.0), (43, 4.0)]
    assert sorted(found) == [0, 20, 40, 60]
    assert nearest_vectors(docs.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def expected_verdict(url: str | None, rules: list[UrlRule]) -> tuple[str, str, str | None, str]:
    """Host, path, rule and verdict, by looking at each rule."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        stop = min([i for i in (rest.find(c, end) for c in "?#") if i >= 0], default=len(rest))
        path = rest[end:stop]
    fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.name), default=None)
    return (host, path, best and best.name, best.verdict if best else "allow")


def test_url_verdicts(spark, sample_dirs):
    for name in ("sf0.01", "odd"):
        pages = table(sample_dirs[name], "pages")
        found = {r["page_id"]: tuple(r)[1:] for r in queries.url_verdicts(spark, sample_dirs[name]).collect()}
        assert found == {k: expected_verdict(text_or_none(u), queries.URL_RULES) for k, u in zip(pages["page_id"], pages["url"], strict=True)}
    odd = [None, "", "no address", "http://", "://COM/x", "http://Example.COM/en/a", "https://www.example.com/en/?q=/", "a://b://net/es/",
           "http://net/es/", "http://x.net/es", "http://net?/es/", "http://a.net/fr/\n#x", "http://exampleXcom/en/", "http://é.com/é" * 300,
           "http://xcom/", "http://.com/", "http://com"]
    rules = [*queries.URL_RULES, *(UrlRule(f"site{i}.org", "/a/", "block") for i in range(90)), UrlRule("é.com", "/é", "block")]
    odd += [f"http://www.SITE{i}.org/a/b" for i in range(0, 95, 7)]
    rows = spark.createDataFrame([(i, u, "h", "p", "r") for i, u in enumerate(odd)], "page_id long, url string, host string, path string, rule string")
    assert {r[0]: tuple(r)[1:] for r in judge_urls(rows, rules).collect()} == {i: expected_verdict(u, rules) for i, u in enumerate(odd)}
    assert judge_urls(rows.where("false"), rules).count() == 0


def test_globs_of_one_and_two_stars():
    automaton = GlobAutomaton(["a*c", "a**c", "*", "", "b/**", "x" * 70 + "*"])
    texts = ["ac", "a/c", "abcc", "", "b/", "b/x/y", "x" * 70, "x" * 69 + "y"]
    expected = [[True, True, True, False, False, False], [False, True, False, False, False, False],
                [True, True, True, False, False, False], [False, False, True, True, False, False],
                [False, False, False, False, True, False], [False, False, False, False, True, False],
                [False, False, True, False, False, True], [False, False, True, False, False, False]]
    assert automaton.run([t.encode() for t in texts]).tolist() == expected
    assert automaton.run([]).shape == (0, 6)


def expected_revisit(revisit: tuple, captures: list[tuple]) -> tuple:
    """Reference, digest, headers and outcome of one revisit, by looking at every response."""
    _, url, at, _, headers, _ = revisit
    own = {}
    for k, v in (headers or {}).items():
        own.setdefault(k.lower(), v)
    before = [c for c in captures if c[3] == 200 and url and at and c[1] == url and c[2] and c[2] <= at]
    if not before:
        return None, None, None, "missing"
    found = max(before, key=lambda c: (c[2], c[0]))
    old = {k.lower(): v for k, v in (found[4] or {}).items()}
    outcome = "unverified"
    for name in ("etag", "last-modified"):
        if own.get(name) is not None and old.get(name) is not None:
            outcome = "resolved" if own[name].removeprefix("W/") == old[name].removeprefix("W/") else "changed"
            break
    if outcome == "changed":
        return None, None, None, outcome
    return found[0], found[5], old | {k: v for k, v in own.items() if k in PERMITTED_HEADERS}, outcome


def test_revisits_take_the_latest_earlier_response(spark):
    """Captures made up for the test: few addresses, many at one instant or around midnight."""
    rng = random.Random(9)
    start = datetime(2024, 3, 1, 22)
    captures = []
    for i in range(400):
        headers = {"ETag": rng.choice(['"1"', 'W/"1"', '"2"'])} if rng.random() < 0.6 else {}
        headers |= {"Last-Modified": rng.choice("xy")} if rng.random() < 0.6 else {}
        headers |= {"Content-Type": rng.choice("pq"), "DATE": str(i)}
        captures.append((f"r{i:03}", rng.choice(["http://a.org/1", "http://a.org/2", "http://b.org/", None]),
                         None if rng.random() < 0.03 else start + timedelta(hours=rng.randrange(400) // 2), rng.choice([200, 304, 304, 404, None]),
                         None if rng.random() < 0.05 else headers, f"d{i}"))
    rows = spark.createDataFrame([(*c, "x", 1) for c in captures], "record_id string, url string, captured_at timestamp, status int, "
                                 "headers map<string,string>, payload_digest string, `last` string, day int")
    found = {r["record_id"]: (r["refers_to"], r["payload_digest"], r["headers"], r["outcome"]) for r in resolve_revisits(rows).collect()}
    assert found == {c[0]: expected_revisit(c, captures) for c in captures if c[3] == 304}
    assert {v[3] for v in found.values()} == {"resolved", "unverified", "changed", "missing"}
    assert resolve_revisits(rows.where("false")).count() == 0


def test_revisits_know_an_address_by_its_canonical_form(spark):
    at = datetime(2024, 1, 1)
    rows = [("a", "http://WWW.Site.org:80/x/#top", at, 200, {"ETag": "1"}, "d"), ("b", "https://site.org/x", at, 304, {"etag": "W/1"}, None),
            ("b", "https://site.org/x", at, 304, {"etag": "W/1"}, None), ("c", "https://site.org/X", at, 304, {"etag": "1"}, None)]
    found = resolve_revisits(spark.createDataFrame(rows, "record_id string, url string, captured_at timestamp, status int, "
                                                   "headers map<string,string>, payload_digest string"))
    assert sorted((r["record_id"], r["outcome"], r["refers_to"]) for r in found.collect()) == [
        ("b", "resolved", "a"), ("b", "resolved", "a"), ("c", "missing", None)]


def test_response_without_record_id_serves_later_days(spark):
    """An earlier response has no id; it still stands for the revisits of later days."""
    rows = [(None, "http://site.org/x", datetime(2024, 1, 1), 200, {"ETag": "1"}, "new"), ("old", "http://site.org/x", datetime(2023, 12, 1), 200, {"ETag": "0"}, "old"),
            ("same day", "http://site.org/x", datetime(2024, 1, 1, 5), 304, {"ETag": "1"}, None), ("later", "http://site.org/x", datetime(2024, 3, 1), 304, {"ETag": "1"}, None)]
    found = resolve_revisits(spark.createDataFrame(rows, "record_id string, url string, captured_at timestamp, status int, "
                                                   "headers map<string,string>, payload_digest string"))
    assert sorted((r["record_id"], r["outcome"], r["payload_digest"]) for r in found.collect()) == [("later", "resolved", "new"), ("same day", "resolved", "new")]
