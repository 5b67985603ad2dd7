"""Similar documents, near vectors and addresses made up for these tests, checked by brute force."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import components, neighbours, similar, urls


def brute_components(rows, percent=75):
    sets = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for g, (doc, _) in zip(group, rows, strict=True):
        smallest[g].append(doc)
    return {doc: (len(s), min(smallest[g])) for (doc, _), s, g in zip(rows, sets, group, strict=True)}


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_similar_documents(spark, monkeypatch, block_rows):
    monkeypatch.setattr(similar, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(block_rows)
    passage = [f"p{i}" for i in range(30)]
    templates = [[f"t{k}w{i}" for i in range(int(random.integers(6, 150)))] for k in range(12)]
    rows = []
    for i in range(420):
        words = list(templates[min(int(random.integers(0, 30)), 11)])
        for at in random.integers(0, len(words), int(random.integers(0, 4))):
            words[at] = f"n{random.integers(1000)}"
        if i % 3 == 0:
            words = [f"u{i}_{j}" for j in range(int(random.integers(1, 60)))] + passage
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else "\n".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \t"), (1003, "one two"), (1004, "One  TWO"), (1005, "two one"), (1006, "É a b c d"), (1007, "é a b c d"),
             (1008, "w " * 30_000), (1009, "w w w w w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as code", "1 as id").repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_documents(docs).collect()}
    assert found == brute_components(rows)


def test_similar_documents_of_odd_tables(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "z z"), (3, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r["doc_id"]), str(r["component_id"])) for r in similar.similar_documents(docs).collect())
    assert found == [("1", "1"), ("1", "1"), ("3", "1"), ("None", "1"), ("None", "None")]
    assert similar.similar_documents(docs.limit(0)).count() == 0


def test_near_copies_meet_at_few_of_their_shared_shingles(spark):
    texts = [[f"d{i}w{j}" for j in range(400)] for i in range(200)]
    rows = [(2 * i + k, " ".join(words[:200] + [f"new{k}"] + words[201:])) for i, words in enumerate(texts) for k in range(2)]
    docs = spark.createDataFrame(rows, "id long, text string")
    keys = similar._rare_first(docs, 5, 75, np.zeros(similar.COUNTERS, np.uint8))
    met = similar._meetings(keys, 16)
    assert met.groupBy("meeting").agg(F.count_distinct("code").alias("sets")).where("sets = 2").count() >= 200
    assert met.count() < 3 * len(rows)


def test_bounds_never_fall_short():
    random = np.random.default_rng(2)
    whole = random.integers(0, 1 << 63, 90_000, dtype=np.uint64)
    for size in (5, 300, 60_000):
        a, b = np.unique(random.choice(whole, size)), np.unique(random.choice(whole, size))
        points = [np.frombuffer(similar.count_vector(x), np.uint8) for x in (a, b)]
        points = [similar.fold(x, min(map(len, points))) for x in points]
        assert similar.overlap_bound(*points, len(a), len(b)) >= len(np.intersect1d(a, b))


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components.connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_nearest_vectors(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(20, 12))
    vectors = [(centres[i % 20] + random.normal(size=12) * 0.5).astype(np.float32).tolist() for i in range(3000)]
    for i in range(500, 900):
        vectors[i] = vectors[500]
    rows = [*enumerate(vectors), (3000, None), (3100, [0.0] * 12), (3200, [float("nan")] * 12), (3300, [None] * 12), (3400, [1.0]), (None, vectors[3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as rank")
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(table, F.col("id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    points, hits = np.array(vectors, np.float64), 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        assert len(found[query]) == 10 and all(s == pytest.approx(distance[i], abs=1e-12) for i, s in found[query])
        hits += len({i for i, _ in found[query]} & set(best))
    assert sorted(found) == list(range(0, 3000, 100)) and hits / 300 >= 0.9
    assert [i for i, _ in found[600]] == list(range(500, 510))
    few = neighbours.nearest_vectors(table.where("vec_id < 4"), F.col("id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert neighbours.nearest_vectors(table.limit(0), F.col("id") == 0).count() == 0


def test_nearest_vectors_misses_none_without_clusters(spark):
    random = np.random.default_rng(9)
    points = random.normal(size=(20_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)), "embedding": pa.array(list(points))}))
    found = defaultdict(set)
    for r in neighbours.nearest_vectors(table, F.col("id") % 200 == 0).collect():
        found[r["query_id"]].add(r["vec_id"])
    exact = points.astype(np.float64)
    for query in range(0, len(points), 200):
        distance = ((exact - exact[query]) ** 2).sum(axis=1)
        assert found[query] == set(np.argsort(distance)[1:11].tolist())


def test_graph_rounds_bring_a_bounded_number_of_vectors_to_each_node(spark, tmp_path, monkeypatch):
    points = np.random.default_rng(3).normal(size=(1000, 64)).astype(np.float32)
    # Numbers far apart, as in a large table, where neighbours seldom have numbers close together.
    nodes = spark.createDataFrame(pa.table({"node": np.arange(len(points)) << 13, "vector": pa.array(list(points))}))
    brought, join = spark.sparkContext.accumulator(0), neighbours._join_neighbours

    def counted(count):
        joined = join(count)

        def run(around: pa.Table) -> pa.Table:
            brought.add(around.num_rows)
            return joined(around)
        return run

    monkeypatch.setattr(neighbours, "_join_neighbours", counted)
    edges = neighbours.build_graph(nodes, str(tmp_path), neighbours=16, rounds=1)
    assert edges.count() == 16 * len(points)
    assert 0 < brought.value <= 16 * len(points)


def test_url_rules_and_classifier(spark):
    # Addresses made up for this test.
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    fixed = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/fr": ("example.net", "/fr", "net/", "block"),
        "https://xexample.com/de/": ("xexample.com", "/de/", None, None), "ftp://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"),
        "no scheme": ("", "", None, None), None: ("", "", None, None), "http://net?q=/": ("net", "", None, None), "a://b://c/d": ("b:", "//c/d", None, None),
    }
    trained = [f"http://{'www' if i % 2 else 'm'}.{'casino-' if i % 5 == 0 else ''}shop{i % 40}.org/en/{i}" for i in range(600)]
    rows = list(enumerate([*fixed, *trained]))
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'x' as host")
    found = {r["page_id"]: r for r in urls.filter_urls(pages, rules, ["casino"]).collect()}
    assert len(found) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(fixed.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict if verdict else found[i]["verdict"] in ("allow", "block")
    right = [(found[i]["verdict"] == "block") == ("casino" in u) for i, u in rows[len(fixed):]]
    assert np.mean(right) > 0.97
    assert urls.filter_urls(pages.limit(0), rules, ["casino"]).count() == 0


def test_classifier_on_held_out_addresses(spark):
    random = np.random.default_rng(6)
    address = lambda bad: f"http://{'-'.join(random.choice(['win', 'free', 'hot', 'top'], 3)) if bad else random.choice(['news', 'wiki', 'blog'])}{random.integers(99)}.example.org/{random.integers(9999)}"
    rows = [(address(i % 4 == 0), int(i % 4 == 0)) for i in range(2000)]
    table = spark.createDataFrame(rows, "url string, bad int").withColumns({"host": urls.host_of(F.col("url")), "path": urls.path_of(F.col("url"))})
    train, test = table.where("crc32(url) % 4 <> 2"), table.where("crc32(url) % 4 = 2").withColumnRenamed("bad", "truth")
    scored = urls.UrlClassifier(train).predict(test)
    assert scored.where("bad = (truth = 1)").count() / test.count() > 0.95
