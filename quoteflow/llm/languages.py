"""Language of texts, inferred as a mixture of languages.

Each language is a distribution over byte trigrams of words. A document is taken for a mixture:
every word comes from one of its languages, and expectation-maximisation estimates their shares
from the words' likelihoods. Sets of one, two and more languages are fitted, and the set with the
highest likelihood after a penalty for its size gives the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.words import _LOWER, _SPACE, _slices, text_bytes

BINS = 1 << 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Names of the languages, and the log-probability of each trigram bin in each of them."""

    names: list[str]
    log_probability: np.ndarray


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a batch: first text, trigram bin of every byte in words, first bins of the words, words per text."""
    raw, offsets = text_bytes(texts)
    for first, last in _slices(offsets):
        data = raw[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        ink = ~_SPACE[data]
        padded = np.full(len(data) + 2, 32, np.uint32)
        padded[1:-1] = np.where(ink, _LOWER[data], 32)
        code = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
        bins = ((code * np.uint32(2654435761)) >> np.uint32(16))[ink]
        begins = ink.copy()
        begins[1:] &= ~ink[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        begins[inner] = ink[inner]
        starts = np.flatnonzero(begins)
        yield first, bins, np.flatnonzero(begins[ink]), np.diff(np.searchsorted(starts, bounds))


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", max_documents: int = 20_000) -> LanguageModel:
    """Fit the trigram distributions on about ``max_documents`` documents with a known language.

    They are chosen by a hash of their id. Without any labelled text the model knows no language.
    """
    labelled = docs.where(F.col(f"`{lang_col}`").isNotNull() & F.col(f"`{text_col}`").isNotNull())
    share = min(1.0, max_documents / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(f"`{id_col}`"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, bins, starts, words in _trigrams(batch.column("text")):
                sizes = np.diff(np.append(starts, len(bins)))
                ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(words)])]
                for k in range(len(words)):
                    own = totals.setdefault(lang[first + k], np.zeros(BINS, np.int64))
                    np.add.at(own, bins[ends[k]:ends[k + 1]], 1)
        for name, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(own[seen])], ["lang", "bin", "n"])

    rows = chosen.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "lang string, bin int, n long")
    # At most one row for each language and bin.
    table = rows.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((len(names), BINS), 0.5, np.float64)
    place = {name: k for k, name in enumerate(names)}
    counts[[place[x] for x in table.column("lang").to_pylist()], table.column("bin").to_numpy()] += table.column("n").to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _fit(likelihood: np.ndarray, starts: np.ndarray, counts: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares (languages x texts) by expectation-maximisation, and the log-likelihood of each text."""
    shares = allowed / allowed.sum(axis=0)
    owner = np.repeat(np.arange(len(counts)), counts)
    for _ in range(rounds):
        joint = likelihood * shares[:, owner]
        total = np.maximum(joint.sum(axis=0), 1e-30)
        shares = np.add.reduceat(joint / total, starts, axis=1) / counts
    total = np.maximum((likelihood * shares[:, owner]).sum(axis=0), 1e-30)
    return shares, np.add.reduceat(np.log(total), starts)


def infer(model: LanguageModel, texts: pa.Array, most_languages: int = 3, penalty: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages (texts x languages) and whether a text has any word.

    A set of k languages is charged ``penalty`` * k * ln(number of words).
    """
    out, worded = np.zeros((len(texts), len(model.names)), np.float32), np.zeros(len(texts), bool)
    if not model.names:
        return out, worded
    for first, bins, starts, counts in _trigrams(texts):
        full = np.flatnonzero(counts)
        if not len(full):
            continue
        counts = counts[full]
        words = np.stack([np.add.reduceat(row[bins], starts) for row in model.log_probability])
        likelihood = np.exp(words - words.max(axis=0))
        begin = np.cumsum(counts) - counts
        every, _ = _fit(likelihood, begin, counts, np.ones((len(model.names), len(full)), np.float32), 6)
        ranked = np.argsort(-every, axis=0, kind="stable")
        best = np.zeros_like(every)
        best[ranked[0], np.arange(len(full))] = 1
        # Texts that are not plainly in one language are fitted with growing sets of languages.
        mixed = np.flatnonzero(every.max(axis=0) < 0.95)
        if len(mixed):
            own = np.repeat(np.isin(np.arange(len(full)), mixed), counts)
            part, sizes = likelihood[:, own], counts[mixed]
            at, top = np.cumsum(sizes) - sizes, np.full(len(mixed), -np.inf)
            for k in range(1, min(most_languages, len(model.names)) + 1):
                allowed = np.zeros((len(model.names), len(mixed)), np.float32)
                allowed[ranked[:k, mixed], np.arange(len(mixed))] = 1
                shares, fit = _fit(part, at, sizes, allowed, 6 if k > 1 else 0)
                score = fit - penalty * k * np.log(sizes + 1)
                better = score > top
                best[:, mixed[better]] = shares[:, better]
                top = np.maximum(top, score)
        out[first + full], worded[first + full] = best.T, True
    return out, worded


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred``, ``score`` (share of that language), ``languages`` (all shares).

    A null text, one without letters, or any text under a model without languages is ``und`` with
    score 0. Other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            shares, worded = infer(known, batch.column("text"))
            worded &= pc.match_substring_regex(batch.column("text"), r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            best = shares.argmax(axis=1) if known.names else np.zeros(len(worded), np.int64)
            names = [known.names[k] if ok else UNKNOWN for k, ok in zip(best, worded, strict=True)]
            scores = [float(min(1, row[k])) if ok else 0.0 for row, k, ok in zip(shares, best, worded, strict=True)]
            sets = [[(known.names[k], float(row[k])) for k in np.flatnonzero(row > 0.01)] if ok else [] for row, ok in zip(shares, worded, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(sets, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "languages"])

    plain = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return plain.mapInArrow(predict, "doc_id long, lang_pred string, score double, languages map<string, double>")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all documents, kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
