"""Draw documents whose word runs are distributed like those of a target collection.

Features are runs of one to ``max_words`` consecutive words, counted in hashed buckets. A bucket's
gain is the log of how much more frequent it is in the target than in the documents; a document's
weight is the mean gain of its features. Adding fixed Gumbel noise to the weights and taking the
highest scores draws documents with probabilities that follow the weights, without replacement.

Texts are read twice, in slices of whole columns. Within a slice an open-addressed table interns
the features, so that each distinct one is hashed into its bucket once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm.words import text_bytes
from quoteflow.session import fresh_dir

#: Texts are read in slices of about so many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 19

#: Words hold digits, letters and every byte beyond ASCII; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: The five primes of the public XXH64 definition.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: Masks that keep the first 0 to 8 bytes of a little-endian 64-bit integer.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


class Features:
    """The word runs of a slice of texts, as spans of one buffer of words with a space after each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, max_words: int):
        # A space after every text keeps the last word of one from touching the next.
        data = np.insert(data, offsets[1:], 32)
        bounds = offsets + np.arange(len(offsets))
        ink = _IN_WORD[data]
        keep = ink.copy()
        keep[1:] |= ink[:-1]
        closing = np.flatnonzero(keep & ~ink)
        self.words = np.diff(np.searchsorted(closing, bounds))
        joined = np.where(ink, _LOWER[data], 32)[keep]
        ends = np.flatnonzero(joined == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
        last = np.repeat(np.cumsum(self.words), self.words)
        text = np.repeat(np.arange(len(self.words)), self.words)
        runs = [np.flatnonzero(np.arange(len(ends)) + n <= last) for n in range(1, max_words + 1)]
        self.starts = np.concatenate([starts[r] for r in runs])
        self.lengths = np.concatenate([ends[r + n] for n, r in enumerate(runs)]) - self.starts
        self.texts = np.concatenate([text[r] for r in runs])
        self.buffer = np.concatenate([joined, np.zeros(8, np.uint8)]).astype(np.uint8)
        # The eight bytes from every position on.
        self.eight = np.ndarray(len(joined) + 1, "<u8", self.buffer, strides=(1,))

    def keys(self) -> np.ndarray:
        """XXH64 of every feature, computed for all of them together; long ones go to the library."""
        at, left = self.starts.copy(), self.lengths.copy()
        h = _P5 + left.astype(np.uint64)
        for _ in range(3):
            k = np.flatnonzero(left >= 8)
            h[k] = _rotate(h[k] ^ _rotate(self.eight[at[k]] * _P2, 31) * _P1, 27) * _P1 + _P4
            at[k] += 8
            left[k] -= 8
        k = np.flatnonzero((left >= 4) & (left < 8))
        h[k] = _rotate(h[k] ^ (self.eight[at[k]] & _FIRST_BYTES[4]) * _P1, 23) * _P2 + _P3
        at[k] += 4
        left[k] -= 4
        for _ in range(3):
            k = np.flatnonzero((left > 0) & (left < 4))
            h[k] = _rotate(h[k] ^ self.buffer[at[k]].astype(np.uint64) * _P5, 11) * _P1
            at[k] += 1
            left[k] -= 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        h ^= h >> np.uint64(32)
        for k in np.flatnonzero(self.lengths >= 32).tolist():
            h[k] = xxhash.xxh64_intdigest(self.buffer[self.starts[k]:self.starts[k] + self.lengths[k]])
        return h

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether features ``a`` and ``b`` have the same bytes."""
        equal = self.lengths[a] == self.lengths[b]
        for done in range(0, int(self.lengths[a].max(initial=0)), 8):
            k = np.flatnonzero(equal & (self.lengths[a] > done))
            differ = self.eight[self.starts[a[k]] + done] ^ self.eight[self.starts[b[k]] + done]
            equal[k] = differ & _FIRST_BYTES[np.minimum(self.lengths[a[k]] - done, 8)] == 0
        return equal

    def intern(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The table's slot of every feature, and the bucket and the count held in each slot."""
        keys = self.keys()
        size = 1 << max(1, 2 * len(keys)).bit_length()
        held = np.full(size, -1, dtype=np.int64)
        slots = (keys & np.uint64(size - 1)).astype(np.int64)
        seeking = np.arange(len(keys))
        while len(seeking):
            at = slots[seeking]
            free = held[at] < 0
            held[at[free]] = seeking[free]
            found = held[at]
            match = keys[found] == keys[seeking]
            match[match] = self.same(found[match], seeking[match])
            seeking = seeking[~match]
            slots[seeking] = (slots[seeking] + 1) & (size - 1)
        used = np.flatnonzero(held >= 0)
        raw, first = self.buffer.tobytes(), self.starts[held[used]]
        spans = zip(first.tolist(), (first + self.lengths[held[used]]).tolist(), strict=True)
        bucket = np.zeros(size, dtype=np.int64)
        bucket[used] = np.fromiter((zlib.crc32(raw[a:b]) for a, b in spans), np.int64, len(used)) % buckets
        return slots, bucket, np.bincount(slots, minlength=size)


def _slices(texts: pa.Array, max_words: int) -> Iterator[Features]:
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield Features(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], max_words)
        first = last


def bucket_counts(texts: DataFrame, text_col: str = "text", max_words: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only these sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in _slices(batch.column(0), max_words):
                _, bucket, held = features.intern(buckets)
                np.add.at(total, bucket, held)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source frequency of every bucket, rounded down."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, text_col: str = "text", max_words: int = 1,
                    keep: list[str] | None = None) -> DataFrame:
    """The kept columns of every document with ``n_words``, ``n_features`` and ``weight``.

    The weight is the mean gain of the document's features, rounded down; without any it is 0.
    """
    new = ["n_words", "n_features", "weight"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    schema = T.StructType([*(docs.schema[c] for c in keep), *(T.StructField(c, T.LongType()) for c in new)])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((3, 0), dtype=np.int64)]
            for features in _slices(batch.column(batch.num_columns - 1), max_words):
                slots, bucket, _ = features.intern(len(gains))
                # Sums of integers stay exact in doubles up to 2 ** 53.
                sums = np.bincount(features.texts, gains[bucket][slots], len(features.words)).astype(np.int64)
                counts = np.bincount(features.texts, minlength=len(features.words))
                parts.append(np.stack([features.words, counts, sums // np.maximum(counts, 1)]))
            found = np.concatenate(parts, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in found)], [*keep, *new])

    read = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text_col}`").cast("string").alias("__text"))
    return read.mapInArrow(weigh, schema)


def fixed_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down: the same for an id and seed on every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
                   max_words: int = 1, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Rank the drawn documents: ``percent`` of those with at least ``min_words`` words.

    Returns every row with its kept columns (all by default; the id always), ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank``, which is null for rows not drawn. Columns
    with these names are replaced. Ties go to the smaller id; rows that repeat an id are ranked one
    after the other. Null and empty texts have no words and weight 0, and a null id counts as an
    empty one. An empty target gives every bucket the gain of its rarity; an empty table of
    documents gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, max_words, buckets), bucket_counts(target, text_col, max_words, buckets))
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("score", "rank")]
    weighed = weigh_documents(docs, gains, text_col, max_words, list(dict.fromkeys([*keep, id_col])))
    out = fresh_dir(docs.sparkSession, "weighed-documents")
    weighed.withColumn("score", F.col("weight") + fixed_noise(F.col(f"`{id_col}`"), seed)).write.parquet(out)
    scored = docs.sparkSession.read.parquet(out)

    # Scores are logarithms in thousandths, so there are some ten thousand distinct ones at any size.
    # Ranks count on from the number of higher scores, and no sort holds more than one score's rows.
    fits = F.col("n_words") >= min_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = scored.where(fits).groupBy("score").agg(F.count(F.lit(1)).alias("n")).select(
        "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("__above"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("__drawn"))
    within = Window.partitionBy("score").orderBy(F.when(fits, 0).otherwise(1), F.col(f"`{id_col}`"))
    place = F.col("__above") + F.row_number().over(within)
    ranked = scored.join(levels, "score", "left").withColumn("rank", F.when(fits & (place <= F.col("__drawn")), place))
    return ranked.select(*(F.col(f"`{c}`") for c in scored.columns), "rank")
