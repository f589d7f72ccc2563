"""Operators on urls and vectors against plain Python. All rows are made up."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from medallion.llm import topk_search, url_rules, vector_links
from medallion.llm.queries import URL_RULES


def test_given_rules_decide_by_the_longest_that_fits(spark):
    cases = {
        "https://A.Example.ORG/es/5?x=1": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/en/12#a": ("notexample.org", "/en/12", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.com/de/?a://b": ("x.com", "/de/", "com/de/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    labelled = spark.createDataFrame([], "url string, blocked boolean")
    found = url_rules.judge_urls(urls, labelled, URL_RULES).collect()
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in found} == cases


def test_rules_are_mined_from_labels(spark):
    rows = [(f"http://shop{i % 7}.example/{'casino' if i % 3 else 'news'}/{i}", bool(i % 3)) for i in range(300)]
    labelled = spark.createDataFrame([*rows, ("http://a/b", None)], "url string, blocked boolean")
    urls = spark.createDataFrame([("http://new.test/casino/1",), ("http://new.test/news/1",)], "url string")
    verdicts = {row.url: row.verdict for row in url_rules.judge_urls(urls, labelled, {"org/": "allow"}).collect()}
    assert verdicts == {"http://new.test/casino/1": "block", "http://new.test/news/1": "allow"}


def test_a_rare_host_with_only_blocked_urls_is_blocked(spark):
    rows = [(f"http://h{i % 90}.test/{i}", False) for i in range(1500)]
    rows += [(f"http://ads.bad.test/{i}", True) for i in range(6)] + [(f"http://few.test/{i}", True) for i in range(3)]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    urls = spark.createDataFrame([("http://ads.bad.test/new",), ("http://few.test/new",), ("http://h1.test/new",), (None,)], "url string")
    verdicts = {row.url: row.verdict for row in url_rules.judge_urls(urls, labelled, {"org/": "allow"}).collect()}
    assert verdicts == {"http://ads.bad.test/new": "block", "http://few.test/new": "allow", "http://h1.test/new": "allow", None: "allow"}


def test_top_products_equal_those_of_all_rows(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (700, 20)).astype(float)
    vectors[5] = vectors[6]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(900, None), (901, [math.nan] * 20), (902, [None] * 20), (903, [1.0, 2.0]), (904, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = topk_search.top_inner_products(frame.where("vec_id % 50 = 0 or vec_id > 900"), frame, 5).collect()
    expected = set()
    for query in range(0, 700, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(row) for row in found} == expected


def test_blocks_of_vectors_are_searched_in_little_time_and_exactly():
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(20_480, 64))
    vectors = np.floor(vectors / np.linalg.norm(vectors, axis=1)[:, None] * 256)
    vectors[9000:9100] = vectors[3]  # ties

    def block(first, last):
        return topk_search._Block(64, np.arange(first, last).tobytes(), np.ascontiguousarray(vectors[first:last].T).tobytes())

    queries = block(0, 512)
    begin = time.process_time()
    best = topk_search.BestMatches(queries, 5)
    for first in range(0, 20_480, 4096):
        best.meet(queries, block(first, first + 4096))
    assert time.process_time() - begin < 2.5
    for query in range(0, 512, 3):
        scores = vectors @ vectors[query]
        expected = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:5]
        mine = best.query == query
        assert best.row[mine].tolist() == expected
        assert best.score[mine].tolist() == scores[expected].tolist()


@pytest.mark.parametrize("tile", [1024, 16])
def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_links, "TILE_ROWS", tile)
    draw = random.Random(1)
    random_rows = np.random.default_rng(3)
    centres = random_rows.normal(size=(12, 32))
    vectors = np.array([centres[draw.randrange(12)] + random_rows.normal(size=32) * 0.28 for _ in range(240)])
    vectors[7] = vectors[8] * 1  # equal rows
    labels = [draw.choice([1, 2]) for _ in vectors]
    labels[7] = labels[8]
    rows = [(i, vector.tolist(), label) for i, (vector, label) in enumerate(zip(vectors, labels))]
    rows += [(500, None, 1), (501, [0.0] * 32, 1), (502, [math.inf] * 32, 1), (503, vectors[0].tolist(), None)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        group = np.minimum(group, np.where(linked, group, 999).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(group[i])) for i in range(len(vectors))} | {i: (0, i) for i in range(500, 504)}
    assert linked.any()
    assert {row.vec_id: (row.n_links, row.component_id) for row in found.collect()} == expected


def test_empty_tables_give_no_rows(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.link_vectors(vectors).isEmpty()
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    assert topk_search.top_inner_products(whole, whole, 5).isEmpty()


def test_urls_that_share_many_words_are_mined_in_seconds(spark):
    # Made-up urls: forty words in common, of which each url lacks a few.
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    draw = random.Random(1)
    bad = ["http://a.example/" + "/".join(word for word in words if draw.random() < 0.9) + "/spam" for _ in range(60)]
    good = [f"http://b.example/{'/'.join(draw.sample(words, 5))}" for _ in range(200)]
    labelled = spark.createDataFrame([(url, True) for url in bad] + [(url, False) for url in good], "url string, blocked boolean")
    begin = time.perf_counter()
    rules = url_rules.mine_block_rules(labelled)
    assert ["path:spam"] in [row.parts for row in rules.collect()]
    assert time.perf_counter() - begin < 60
    urls = spark.createDataFrame([("http://c.example/spam",), ("http://c.example/other",)], "url string")
    assert [row.verdict for row in url_rules.judge_urls(urls, labelled, {"org/": "allow"}).orderBy("url").collect()] == ["allow", "block"]


def test_two_parts_block_together_what_neither_does_alone(spark):
    rows = [("http://a.example/x/y", True)] * 30 + [("http://a.example/x/z", False)] * 40 + [("http://a.example/q/y", False)] * 40
    rules = url_rules.mine_block_rules(spark.createDataFrame(rows, "url string, blocked boolean")).collect()
    assert [(sorted(row.parts), row.confidence) for row in rules] == [(["path:x", "path:y"], 1.0)]


def test_parts_are_combined_however_many_a_url_has(spark):
    # Made-up urls: eleven words go along with blocked urls more than x and y, which block together only.
    words = [f"w{letter}" for letter in "abcdefghijk"]
    rows = [(f"http://a.example/x/y/{'/'.join(words)}", True)] * 30
    rows += [(f"http://a.example/{word}/{word}z", False) for word in words for _ in range(40)]
    rows += [(f"http://a.example/{word}/{word}z", False) for word in "xy" for _ in range(100)]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    urls = spark.createDataFrame([("http://b.example/x/y",), ("http://b.example/x",)], "url string")
    assert [row.verdict for row in url_rules.judge_urls(urls, labelled, {"org/": "allow"}).orderBy("url").collect()] == ["allow", "block"]
