"""Embedding groups and address rules against brute-force versions."""

import re

import numpy as np

from loomnet.llm import url_rules, vector_neighbours


def test_vector_groups(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    vectors = [*base, *(base[:60] + 0.1 * rng.normal(size=(60, 16))), *base[:5], *(3 * base[5:8])]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    got = {r["vec_id"]: r for r in vector_neighbours.near_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found == links).all() and links.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def test_no_link_of_a_large_group_is_missed(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=64) + 0.32 * rng.normal(size=(1000, 64))
    vectors = np.vstack([near, rng.normal(size=(2000, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in vector_neighbours.near_vectors(table).collect()}
    assert sum(got.values()) == links.sum() > 100_000
    assert got == dict(enumerate(links))


def plain_verdict(url, rules):
    """Host, path, and the rule that fits best, found by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path, host = re.split("[?#]", rest[len(host) :], maxsplit=1)[0], host.translate({c: c + 32 for c in range(65, 91)})
    fits = [(len(h), len(p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_rules_equal_trying_every_one(spark):
    rng = np.random.default_rng(9)
    pick = lambda *options: str(rng.choice(options))
    urls = ["".join([pick("http://", "", "x://y://"), pick("", "www.", "A.b."), pick("example.com", "EXAMPLE.com", "a.net", "net", "com", "xnet"),
                     pick("/en/", "/es/x", "/fr", "", "?/en/", "#", "/fr/?q"), pick("", "page", "/en/")]) for _ in range(400)]
    urls += ["http://" + "a." * 40_000 + "net/es/", None, "", "://", "http:///en/"]
    pages = spark.createDataFrame([(i, u, "k", "h", "v") for i, u in enumerate(urls)], "page_id long, url string, keys string, hashes string, verdict string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [plain_verdict(u, url_rules.RULES) for u in urls]
    assert {(r["keys"], r["hashes"]) for r in got} == {("k", "h")}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")).count() == 0


def test_longest_rule_wins(spark):
    urls = ["http://A.example.com/en/x?q", "https://www.example.com/en/", "http://x.net/fr/1#a", "http://x.net/de/", "http://example.com", "no address", None, "://com/"]
    want = [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow")]
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == want
