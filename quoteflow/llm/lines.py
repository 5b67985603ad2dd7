"""Drop lines that several documents share, keeping each in the first document that has it.

Two Bloom filters over line hashes, one of lines seen once and one of lines seen in a second
document, tell which lines may repeat. Only those lines are shuffled; grouping them by their
exact text then confirms the repeats and finds the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = b" \t\n\x0b\x0c\r"
#: The filters are cut into blocks of so many bits; a line's bits all lie in one block.
BLOCK_BITS = 1 << 20


def line_key(line: bytes) -> bytes:
    """The text by which lines are compared: stripped ASCII white space, A-Z lower-cased."""
    return line.strip(_SPACE).lower()


def _long_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    keys = {line_key(line) for line in (text or b"").split(b"\n")}
    return {k for k in keys if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars)}


def _bits(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and its two bit positions there."""
    low = np.stack([keys & np.uint64(BLOCK_BITS - 1), (keys >> np.uint64(20)) & np.uint64(BLOCK_BITS - 1)])
    return ((keys >> np.uint64(40)) % np.uint64(blocks)).astype(np.int64), low.astype(np.int64)


def _block_filter(positions: np.ndarray) -> np.ndarray:
    marks = np.zeros(BLOCK_BITS, dtype=bool)
    marks[positions.ravel()] = True
    return np.packbits(marks)


def repeat_filter(docs: DataFrame, min_chars: int, bits_per_document: int = 256, max_blocks: int = 1024) -> np.ndarray:
    """Bloom filter of the lines that at least two rows of ``docs`` (id, text) hold.

    One row of filter blocks per task and block is shuffled. The filter has at most
    ``max_blocks`` blocks of 128 KiB, so it can be sent to every task; when a corpus outgrows
    that, more unrepeated lines pass as suspects, which costs time but changes no result.
    """
    blocks = int(np.clip(-(-docs.count() * bits_per_document // BLOCK_BITS), 1, max_blocks))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found.append(np.fromiter((xxhash.xxh3_64_intdigest(k) for k in _long_keys(text, min_chars)), np.uint64))
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        block, low = _bits(keys, blocks)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[b]:cuts[b + 1]]
            once, twice = _block_filter(low[:, own]), _block_filter(low[:, own[counts[own] > 1]])
            yield pa.RecordBatch.from_pydict({"block": pa.array([b], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, twice = None, None, None
        for batch in batches:
            for b, new_once, new_twice in zip(*(batch.column(c).to_pylist() for c in ("block", "once", "twice")), strict=True):
                new_once, new_twice = np.frombuffer(new_once, np.uint8), np.frombuffer(new_twice, np.uint8)
                if b != at:
                    if at is not None:
                        yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "twice": [twice.tobytes()]})
                    at, once, twice = b, new_once.copy(), new_twice.copy()
                else:
                    twice |= new_twice | (once & new_once)
                    once |= new_once
        if at is not None:
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "twice": [twice.tobytes()]})

    partial = docs.select("text").mapInArrow(build, "block int, once binary, twice binary")
    merged = partial.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, twice binary")
    out = np.zeros((blocks, BLOCK_BITS // 8), dtype=np.uint8)
    for row in merged.toLocalIterator():
        out[row["block"]] = np.frombuffer(row["twice"], np.uint8)
    return out


def suspected_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Rows (id, key) of the lines that the filter takes for repeats, once per document."""
    session = docs.sparkSession
    shared = session.sparkContext.broadcast(repeat_filter(docs, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                own = list(_long_keys(text, min_chars))
                ids += [doc] * len(own)
                keys += own
            block, low = _bits(np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys)), len(twice))
            hit = np.ones(len(keys), dtype=bool)
            for position in low:
                hit &= (twice[block, position >> 3] >> (7 - (position & 7)).astype(np.uint8)) & 1 == 1
            chosen = pa.array(hit)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).filter(chosen), pa.array(keys, pa.binary()).filter(chosen)], ["id", "key"])

    return docs.where("id is not null").mapInArrow(suspects, "id long, key binary")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Remove lines of at least ``min_chars`` characters that an earlier document also has.

    Lines are compared without surrounding white space and with A-Z as a-z. A line found in two
    or more documents stays, with all its repeats there, only in the document with the smallest
    id. All input columns are returned, ``text_col`` with the lines that stay, plus ``n_lines``
    (lines before) and ``n_dropped``, which replace input columns of those names. A null text is
    one empty line and stays null. Rows that share an id count as one document; a row without an
    id neither claims nor loses lines. An empty table gives an empty result.
    """
    plain = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    suspects = suspected_lines(plain, min_chars)
    shared = suspects.groupBy("key").agg(F.min("id").alias("keeper"), F.max("id").alias("last")).where("keeper < last")
    lost = (suspects.join(shared.select("key", "keeper"), "key").where("id > keeper")
            .groupBy(F.col("id").alias("__id")).agg(F.collect_set("key").alias("__lost")))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*(F.col(f"`{c}`") for c in kept)).join(lost, F.col(f"`{id_col}`").cast("long") == F.col("__id"), "left").drop("__id")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, lost_keys in zip(batch.column(text_col).cast(pa.binary()).to_pylist(), batch.column("__lost").to_pylist(), strict=True):
                before = (text or b"").split(b"\n")
                lines.append(len(before))
                if lost_keys:
                    gone = set(lost_keys)
                    after = [line for line in before if line_key(line) not in gone]
                    text = b"\n".join(after)
                    dropped.append(len(before) - len(after))
                else:
                    dropped.append(0)
                texts.append(text)
            columns = {c: batch.column(c) for c in kept} | {text_col: pa.array(texts, pa.binary()).cast(pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return joined.mapInArrow(clean, schema)
