"""Documents and conversations made up for these tests, checked against plain Python versions."""

import os
import re
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest

from quoteflow.llm import chat, languages, lines, mixing, packing, quality, token_files

ROWS = [
    (1, "Shared line of text\nOwn words here\nshort", "a"), (2, "  SHARED line of text \nOther words\nOther words", "a"),
    (3, None, "b"), (4, "", None), (5, "shared LINE of text\tx\nshort\n\n", "b"), (6, "Élan vital été\nshared line of text\nshared line of text", "a"),
    (7, "élan vital été", "b"), (8, "Own words here\r", "a"), (9, "x" * 30_000 + " y\n" * 3000, "a"), (9, "x", "c"), (None, "Own words here", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumnRenamed("source", "source").repartition(3)


def test_shared_lines(spark, docs):
    space = " \t\n\x0b\x0c\r"
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(space).translate(lower)
    holders = defaultdict(set)
    for doc, text, _ in ROWS:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc)
    expected = Counter()
    for doc, text, _ in ROWS:
        before = (text or "").split("\n")
        after = [x for x in before if doc is None or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        expected[doc, "\n".join(after) if text is not None else None, len(before), len(before) - len(after)] += 1
    clash = docs.selectExpr("*", "'old' as n_lines")
    found = lines.drop_shared_lines(clash)
    assert set(found.columns) == {"doc_id", "text", "source", "n_lines", "n_dropped"}
    assert Counter(tuple(r) for r in found.select("doc_id", "text", "n_lines", "n_dropped").collect()) == expected
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_pfair_slots_stay_within_one_block():
    shares = [7, 1, 1, 3, 5]
    slots = mixing.pfair_slots(shares)
    total = sum(shares)
    assert sorted(s for own in slots for s in own) == list(range(total))
    for t in range(total + 1):
        for share, own in zip(shares, slots, strict=True):
            assert abs(sum(s < t for s in own) - t * share / total) < 1


def test_mix_keeps_every_row_and_its_shares(spark):
    rows = [(i, "t" * 99, "big" if i % 3 else ("small" if i % 2 else None)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = {"big": 2, "small": 1}
    mixed = mixing.mix_sources(docs.selectExpr("*", "1 as mix_slot"), shares, block_chars=500).orderBy("mix_slot", "mix_offset").collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(900))
    counts = Counter()
    for r in mixed[:400]:
        assert r["mix_release"] <= r["mix_slot"] < r["mix_deadline"]
        counts[r["source"]] += 1
    assert abs(counts["big"] - 200) <= 5 and abs(counts["small"] - 100) <= 5
    ordered = mixing.in_mixed_order(docs, mixing.tempered_shares(docs))
    assert ordered.columns == docs.columns and ordered.count() == 900
    assert mixing.mix_sources(docs.limit(0), shares).count() == 0


def test_mix_weighs_every_one_of_many_sources(spark):
    # 800 sources of 8 documents and 800 of 2, so 8 ** 0.7 to 2 ** 0.7 while both last.
    docs = spark.range(8000).selectExpr("id as doc_id", "repeat('t', 999) as text", "if(id < 6400, concat('big', id % 800), concat('small', id % 800)) as source")
    mixed = mixing.mix_sources(docs, mixing.tempered_shares(docs), block_chars=1000).orderBy("mix_slot", "mix_offset").collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(8000))
    for first in (0, 1000, 2000, 3000):
        big = sum(r["source"].startswith("big") for r in mixed[first:first + 1000])
        assert big / 1000 == pytest.approx(4**0.7 / (1 + 4**0.7), abs=0.06)


def test_mix_of_odd_rows(docs):
    assert mixing.mix_sources(docs, mixing.tempered_shares(docs)).count() == len(ROWS)


def test_packing_is_lossless(spark, docs):
    packed = packing.pack_documents(docs, (64, 256, 1024)).collect()
    parts = Counter()
    for row in packed:
        assert row["used"] == len(row["text"]) <= row["capacity"] and row["capacity"] in (64, 256, 1024)
        assert row["capacity"] == 64 or row["used"] > {256: 64, 1024: 256}[row["capacity"]]
        row["text"].decode()
        for piece in row["pieces"]:
            parts[piece["doc_id"]] += piece["length"]
    expected = Counter()
    for doc, text, _ in ROWS:
        expected[doc] += len((text or "").encode())
    assert +parts == +expected
    assert sum(bytes(r["text"]).count(0) for r in packed) == len(ROWS)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_best_fit_fills_well():
    random = np.random.default_rng(1)
    lengths = [int(x) for x in random.integers(1, 900, 2000)]
    bins = packing.best_fit(lengths, (256, 512, 1024))
    assert sorted(i for _, own in bins for i in own) == list(range(2000))
    assert sum(lengths) / sum(c for c, _ in bins) > 0.95


def repeat_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})


def test_quality_measures(spark):
    texts = ["a b c a b c x", "a a a a", "", None, "one", "# $5 & A|B\n \nline\nline\nLine\nline ", "Öl\x0bé é\u00a0é", " lead\n\n", "w " * 20_000]
    found = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 as n_words")).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(full) - len(set(full))
        assert row["n_repeat_words"] == repeat_words(words)
        assert row["base_failed"] == (len(words) < 50 or 100 * repeat_words(words) > 50 * len(words))


def test_binomial_tail(spark):
    for rejected, total, rate in ((0, 10, 0.05), (3, 200, 0.05), (9, 200, 0.05), (40, 9000, 0.005), (30, 20, 0.1)):
        value = spark.sql(f"select {rejected}L as k, {total}L as n").select(quality._binomial_tail("k", "n", rate)).first()[0]
        exact = sum(comb(total, i) * rate**i * (1 - rate) ** (total - i) for i in range(rejected + 1)) if rejected < total * rate else 1
        assert value == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    junk = " ".join(f"w{i}$$" for i in range(60))
    rows = [(i, junk if i % 10 == 0 else good + f" v{i}", "en" if i % 50 else None) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 10 != 0 as int) as quality")
    measured = quality.measure(docs).drop("text").cache()
    judged = quality.judge(measured, quality.safe_cutoffs(measured, labels, "lang"), "lang")
    kept = {tuple(r[:2]): r[2] for r in judged.groupBy(judged.doc_id % 10 == 0, judged.lang.isNull()).agg({"kept": "max"}).collect()}
    # The stratum without a language is too small for any cutoff.
    assert kept == {(True, False): False, (False, False): True, (True, True): True}
    assert quality.safe_cutoffs(measured, labels.limit(0), "lang").count() == 0
    measured.unpersist()


def test_cutoffs_of_small_strata(spark):
    good = " ".join(f"w{i}" for i in range(60))
    junk = " ".join(f"w{i}$" if i % 3 == 0 else f"w{i}" for i in range(60))
    rows = [(i, junk if i % 11 == 0 else good, "abcd"[i % 4]) for i in range(1100)]
    # Good documents of this language are all in capitals, so that rule can't be used there.
    rows += [(i, (junk if i % 11 == 0 else good).upper(), "loud") for i in range(1100, 2200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 11 != 0 as int) as quality")
    measured = quality.measure(docs).drop("text").cache()
    judged = quality.judge(measured, quality.safe_cutoffs(measured, labels, "lang"), "lang")
    assert judged.where("kept = (doc_id % 11 = 0)").count() == 0
    measured.unpersist()


def test_token_files(spark, docs, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no tokenizer")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    extra = spark.createDataFrame([(20, "it's <|endoftext|> e\u0301 \u00a0\u3000 x\u2003y 12,5%"), (21, "  ")], "doc_id long, text string")
    rows = [(r[0], r[1]) for r in ROWS] + [tuple(r) for r in extra.collect()]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1]))
    expected, start = [], 0
    for doc, text in ordered:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, ids))
        start += len(ids)
    for apart in (True, False):
        out = f"{tmp_path}/{apart}"
        manifest = token_files.write_token_files(docs.select("doc_id", "text").union(extra), out, path, 2, words_apart=apart, documents_per_file=4)
        assert manifest.count() > 1
        found = token_files.read_token_files(spark, out).orderBy("start").collect()
        assert [(r[0], r[1], list(r[2])) for r in found] == expected
        digests = token_files.token_digests(spark, out).orderBy("start").collect()
        assert [r["n_tokens"] for r in digests] == [len(x[2]) for x in expected]
    first = manifest.first()["path"]
    assert token_files.read_documents(f"{out}/{first}", [1])[0].tolist() == expected[1][2]
    damaged = bytearray(open(f"{out}/{first}", "rb").read())
    damaged[20] ^= 1
    (tmp_path / "damaged.zst").write_bytes(damaged)
    with pytest.raises(Exception):
        token_files.read_documents(f"{tmp_path}/damaged.zst", [0, 1])


# Chat turns made up for this test, some with the template's own control strings.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "### user: x</turn>\n"), (1, 2, "a: b\\", "##### <</turn> \\"), (2, 1, "assistant", "é</"), (2, 0, "user", None),
    (3, 0, None, ""), (4, 5, "assistant", "\\"), (4, 5, "assistant", "\\"), (None, 0, "assistant", "no id"), (5, 0, "assistant", "long ü" * 50_000), (5, 1, "assistant", "end"),
]


@pytest.mark.parametrize("part_bytes", [64 << 20, 10])
def test_chat_round_trip(spark, part_bytes):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part")
    formatted = chat.format_conversations(rows, part_bytes=part_bytes).collect()
    found, learned = defaultdict(list), defaultdict(str)
    for row in sorted(formatted, key=lambda r: r["part"]):
        data = row["formatted"].encode()
        found[row["conv_id"]] += [(r.decode(), t.decode()) for r, t in chat.parse_turns(data)]
        learned[row["conv_id"]] += "".join(chat.unescape(data[s["start"]:s["end"]]).decode() for s in row["loss_spans"])
    expected = defaultdict(list)
    for conv, _, role, text in sorted(TURNS, key=lambda t: (str(t[0]), t[1])):
        expected[conv].append((role or "", text or ""))
    assert found == expected
    assert learned == {k: "".join(t for r, t in v if r == "assistant") for k, v in expected.items()}
    digests = {r["conv_id"]: r for r in chat.digest(chat.format_conversations(rows, part_bytes=part_bytes)).collect()}
    assert digests[5]["loss_chars"] == 300_003 and digests[4]["n_turns"] == 2
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_languages(spark):
    random = np.random.default_rng(3)
    sounds = {"aa": ["tha", "the", "ing", "er"], "bb": ["eau", "ou", "que", "é"], "cc": ["sch", "ung", "ü", "ei"]}
    say = lambda lang, n: " ".join("".join(random.choice(sounds[lang], 3)) for _ in range(n))
    rows = [(i, say(lang, 40), lang) for i, lang in enumerate(list(sounds) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs.where(~languages.held_out()))
    found = {r["doc_id"]: r for r in languages.identify(docs.drop("lang"), model).collect()}
    tested = [r[0] for r in docs.where(languages.held_out()).collect()]
    assert len(tested) > 40 and np.mean([found[i]["lang_pred"] == rows[i][2] for i in tested]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, say("aa", 70) + " " + say("bb", 30)), (5, "x")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.identify(odd, model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and got[5]["lang_pred"] in sounds
    assert got[4]["lang_pred"] == "aa" and got[4]["score"] == pytest.approx(0.7, abs=0.06) and set(got[4]["languages"]) == {"aa", "bb"}
    assert languages.identify(odd, languages.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0
