"""Periodic runs, vector codes and URL verdicts against brute force on small made-up inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import loops, periods, url_filter, vector_codes


def all_runs(words, min_length=6, min_exponent=4):
    """Every run, by comparing all words at every distance."""
    found = []
    for q in range(1, len(words) // min_exponent + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                run = words[start:i + q]
                smaller = any(run[d:] == run[:-d] for d in range(1, q))
                if i > start and len(run) >= max(min_length, min_exponent * q) and not smaller:
                    found.append((start, len(run), q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_all_comparisons():
    rnd, total = random.Random(1), 0
    for _ in range(400):
        words = []
        while len(words) < rnd.choice([0, 3, 20, 150]):
            part = [rnd.randrange(rnd.choice([1, 2, 9])) for _ in range(rnd.randint(1, rnd.choice([3, 12, 40])))]
            words += (part * 8)[:int(len(part) * rnd.uniform(1, 7))]
        last = {w: i for i, w in enumerate(words)}
        got = periods.periodic_runs(np.array([last[w] for w in words], dtype=np.int64))
        want = all_runs(words)
        assert [tuple(r) for r in got.tolist()] == want
        total += len(want)
    assert total > 200


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 64, 300)
    low = rng.integers(0, 299, 500)
    high = rng.integers(low + 1, 301)
    bound, k = rng.integers(0, 64, 500), rng.integers(0, high - low)
    tree = periods.WaveletTree(values, 6)
    assert tree.count_below(low, high, bound).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(low, high, bound)]
    assert tree.smallest(low, high, k).tolist() == [np.sort(values[a:b])[i] for a, b, i in zip(low, high, k)]


def test_loops_are_collapsed_per_text(spark, docs, by_id):
    more = {2000: "go on " * 9 + "then stop", 2001: "x " * 5, 2002: "x\t" * 6, 2003: "on " * 3, 2004: "on on on"}
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in loops.collapse_loops(rows.coalesce(1)).collect()}
    for i, text in {**by_id, **more}.items():
        words = text.encode().split()
        runs = all_runs(words)
        gone = {j for start, length, q in runs for j in range(start + q, start + length)}
        assert got[i] == (runs, b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    assert got[2000] == ([(0, 18, 2)], "go on then stop") and got[2002][1] == "x" and not got[2001][0]
    clashing = rows.withColumn("runs", F.lit(1))
    assert loops.collapse_loops(clashing.limit(0)).count() == 0 and loops.collapse_loops(clashing).columns == ["doc_id", "runs", "collapsed"]


def lloyd(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    x = np.array([[int(np.floor(1024 * v)) for v in row] for row in vectors]).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        far = np.stack([((x[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        nearest = far.argmin(axis=2)
        for p in range(parts):
            for e in range(books.shape[1]):
                if not last and (nearest[:, p] == e).any():
                    books[p, e] = x[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    return nearest, far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("size, scale", [(300, 1.0), (300, 60000.0), (3, 1.0)])
def test_vector_codes_equal_complete_rescans(spark, size, scale):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(0, 1, (size, 8)), 1) * scale  # coarse values, so that many distances tie
    vectors[1] = vectors[0]
    odd = [(None, [1.0] * 8, 1), (-5, None, 1), (-4, [1.0] * 7 + [None], 1), (-3, [float("nan")] * 8, 2), (-2, [float("-inf")] * 8, 2)]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)] + odd + [(999, [1.0], 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    codes, books = vector_codes.compress_vectors(table, entries=16)
    got = {r.vec_id: r for r in vector_codes.error_by_label(codes).collect()}
    nearest, error, want = lloyd([*vectors, [1.0] * 8], 4, 16, vector_codes.ROUNDS)
    assert np.array_equal(books, want) and len(got) == size + 1
    assert [(list(got[i].code), got[i].error) for i in [*range(size), None]] == list(zip(nearest.tolist(), error.tolist()))
    assert got[0].label_error == sum(error[i] for i in range(0, size, 3)) and got[0].label is None


def test_reassigning_compares_only_what_moved():
    rng = np.random.default_rng(6)
    rows, entries = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (20, 3))
    assigned, distance = vector_codes._nearest(rows, entries)
    for _ in range(5):
        moved = rng.random(20) < 0.3
        entries = np.where(moved[:, None], rng.integers(-3, 4, (20, 3)), entries)
        assigned, distance = vector_codes.reassign(rows, entries, moved, assigned, distance)
        far = vector_codes.squared_distances(rows, entries)
        assert np.array_equal(assigned, far.argmin(axis=1)) and np.array_equal(distance, far.min(axis=1))


def test_no_vectors_give_no_codes(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress_vectors(none)
    assert vector_codes.error_by_label(codes).count() == 0 and books.size == 0


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_longest_rule_judges_a_url(spark):
    urls = {
        "http://a.example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de": ("example.net", "/de", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "x://example.com/de/#/en": ("example.com", "/de/", "example.com/de/", "block"),
        "http://org/fr/://b.net/": ("org", "/fr/://b.net/", "org/fr/", "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://ÄB.net/\n?": ("Äb.net", "/\n", "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == urls
    assert url_filter.judge_urls(pages.limit(0), RULES).columns == ["url", "host", "path", "rule", "verdict"]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_hosts_with_mostly_blocked_pages_are_blocked(spark):
    page = lambda host, bad, good: [(f"http://{host}/de/{i}",) for i in range(bad)] + [(f"http://{host}/en/{i}",) for i in range(good)]
    rows = page("spam.shop.example", 60, 5) + page("few.shop.example", 1, 0) + sum((page(f"h{i}.fine.example", 0, 9) for i in range(40)), [])
    pages = spark.createDataFrame(rows, "url string")
    judged = url_filter.judge_urls(pages, [("block", "example/de/")]).where("rule is null")
    got = {r.host: r.verdict for r in judged.collect()}
    assert [h for h, v in got.items() if v == "block"] == ["spam.shop.example"]


def test_reputation_is_drawn_to_domain_and_suffix(spark):
    name = lambda host: (host, url_filter.registered_domain(F.lit(host)), url_filter.domain_suffix(url_filter.registered_domain(F.lit(host))))
    hosts = {"a.b.shop.co.uk": ("shop.co.uk", "co.uk"), "b.io": ("b.io", "io"), "u@x.b.io:80": ("b.io", "io"), "10.0.0.1": ("10.0.0.1",) * 2,
             "localhost": ("localhost", "localhost"), "": ("", "")}
    for host, want in hosts.items():
        assert tuple(spark.range(1).select(*(c.alias(str(i)) for i, c in enumerate(name(host)[1:]))).first()) == want
    rows = [(f"h{i}.bad.x", True) for i in range(30) for _ in range(5)] + [(f"h{i}.good.x", False) for i in range(30) for _ in range(5)]
    rows += [("new.bad.x", False), ("new.good.x", False), ("new.good.x", None), (None, False)]
    got = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert got["new.bad.x"].bad_share > 0.5 > 0.1 > got["new.good.x"].bad_share
    assert got["new.good.x"].n == 1 and got["h1.bad.x"].lower < got["h1.bad.x"].bad_share and "" in got
