"""The importance draw against a plain Python version, over documents made up for these tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quoteflow.llm import importance
from quoteflow.llm.queries import drawn_documents_query
from quoteflow.session import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def runs(text, longest):
    found = words(text)
    return [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain_draw(docs, target, percent, min_words, seed, longest, buckets):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in runs(text, longest))
    t = Counter(bucket(f) for text in target for f in runs(text, longest))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    scored = []
    for doc, text in docs:
        gains = [gain(bucket(f)) for f in runs(text, longest)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc, len(gains), weight, score, len(words(text)) >= min_words))
    fit = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(fit[:len(fit) * percent // 100])}
    return Counter((*r[:4], ranks.get(id(r))) for r in scored)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_version(spark, longest):
    rng = np.random.default_rng(5)
    pool = ["the", "The", "été", "x1", "q" * 40, "don't", "a-b", "日本", "Z", "word", " ", "tail"]
    docs = [(i, " ".join(rng.choice(pool, rng.integers(0, 30)))) for i in range(200)]
    docs += [(7, docs[7][1]), (7, "another text " * 20), (None, "no id here " * 9), (900, None), (901, ""), (902, "... \n"), (903, "long " * 50_000), (904, "y" * 300_000)]
    target = ["the word the tail", None, "", "été x1 x1"]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'old' as weight", "1 as rank").repartition(4)
    found = importance.draw_documents(table, spark.createDataFrame([(x,) for x in target], "text string"), 30, 5, 9, longest, 97)
    assert found.columns == ["doc_id", "text", "n_words", "n_features", "weight", "score", "rank"]
    got = Counter(tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert got == plain_draw(docs, target, 30, 5, 9, longest, 97)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    none = docs.limit(0)
    assert importance.draw_documents(none, docs).count() == 0
    assert [r["rank"] for r in importance.draw_documents(docs, none, percent=100, min_words=1).collect()] == [1]


def test_table_interns_equal_features_once():
    texts = pa.array(["Ab c1 ab", "", None, "é" * 40 + " abcd abcdefgh abcdefghijk 12345678901234567", "ab"])
    features = next(importance._slices(texts, 2))
    raw = features.buffer.tobytes()
    spans = [raw[a:a + n] for a, n in zip(features.starts, features.lengths, strict=True)]
    assert spans.count(b"ab") == 3 and b"ab c1" in spans and b"ab ab" not in spans
    assert features.keys().tolist() == [xxhash.xxh64_intdigest(x) for x in spans]
    # Keys that all clash still lead to one slot for each distinct feature.
    features.keys = lambda: np.zeros(len(spans), np.uint64)
    slots, bucket, count = features.intern(1000)
    assert len(set(zip(slots.tolist(), spans, strict=True))) == len(set(spans)) == len(set(slots.tolist()))
    assert [int(bucket[s]) for s in slots] == [zlib.crc32(x) % 1000 for x in spans] and count.sum() == len(spans)


def test_query_matches_plain_version(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    target = [r["text"] for r in read_table(spark, folder, "benchmark").collect()]
    found = drawn_documents_query(spark, folder)
    assert [t for _, t in found.dtypes] == ["bigint"] * 5
    assert Counter(tuple(r) for r in found.collect()) == plain_draw(docs, target, 10, 20, 2024, 1, 10_000)
