"""Pack documents into training sequences of several permitted lengths.

Documents go by best fit, longest first, into the open sequence with the least room that still
holds them. Where none does, a new one is opened in the permitted length that costs least for
each byte it would carry, judged by filling it with the documents that still wait. In the end
every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = ("capacity long, used long, pieces array<struct<doc_id: long, start: long, length: long>>, text binary")


def step_cost(capacity: int) -> float:
    """Cost of a training step over one sequence: linear layers, attention and a fixed part."""
    return 512 + capacity + capacity * capacity / 65_536


class _Waiting:
    """Lengths that still wait, with counts, for finding the longest that fits a gap."""

    def __init__(self, lengths: Sequence[int]):
        self.count: dict[int, int] = {}
        for n in lengths:
            self.count[n] = self.count.get(n, 0) + 1
        self.sizes = sorted(self.count)

    def remove(self, n: int) -> None:
        self.count[n] -= 1
        if not self.count[n]:
            del self.count[n]
            self.sizes.pop(bisect_left(self.sizes, n))

    def filled(self, room: int) -> int:
        """Bytes of a gap that the longest fitting lengths would fill."""
        left, at = room, bisect_right(self.sizes, room)
        while at:
            n = self.sizes[at - 1]
            left -= n * min(self.count[n], left // n)
            at = min(at - 1, bisect_right(self.sizes, left))
        return room - left


def best_fit(lengths: Sequence[int], capacities: Sequence[int], cost: Callable[[int], float] = step_cost) -> list[tuple[int, list[int]]]:
    """Sequences as (capacity, item numbers); no length may exceed the largest capacity."""
    sizes = sorted(capacities)
    waiting = _Waiting(lengths)
    room: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[item]
        waiting.remove(n)
        at = bisect_left(room, (n, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left = min((c for c in sizes if c >= n), key=lambda c: cost(c) / (n + waiting.filled(c - n)))
            chosen = len(bins)
            bins.append([])
        bins[chosen].append(item)
        if left > n:
            insort(room, (left - n, chosen))
    used = [sum(lengths[i] for i in own) for own in bins]
    return [(sizes[bisect_left(sizes, u)], own) for u, own in zip(used, bins, strict=True)]


def _pieces(data: bytes, longest: int) -> Iterator[tuple[int, int]]:
    """Spans of at most ``longest`` bytes that cut no character."""
    start = 0
    while start < len(data):
        end = min(len(data), start + longest)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield start, end
        start = end


def pack_documents(docs: DataFrame, capacities: Sequence[int] = (2048, 4096, 8192, 16384), id_col: str = "doc_id",
                   text_col: str = "text", end: bytes = b"\x00", window_bytes: int = 32 << 20) -> DataFrame:
    """Training sequences of UTF-8 bytes, each document followed by the ``end`` byte.

    Returns one row per sequence: ``capacity`` (its permitted length in bytes), ``used``,
    ``pieces`` (document, start byte and length of text of each part, in order) and ``text``
    (the parts, each document's last one with ``end``). A document longer than the largest
    capacity is cut between characters into several parts; nothing is dropped. Null and empty
    texts are a lone ``end``. Every partition packs its own documents, ``window_bytes`` of them
    at a time, so packing needs no shuffle, keeps the order of a mixed corpus at that grain and
    holds one window in memory. An empty table gives no sequences.
    """
    if len(end) != 1 or min(capacities) < 8:
        raise ValueError("end must be one byte and capacities at least 8")
    longest = max(capacities) - len(end)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[int | None, int, bytes, bytes]] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                text = text or b""
                spans = list(_pieces(text, longest)) or [(0, 0)]
                for start, stop in spans:
                    parts.append((doc, start, text[start:stop], end if stop == len(text) else b""))
                held += len(text) + 1
                if held >= window_bytes:
                    yield from packed(parts)
                    parts, held = [], 0
        if parts:
            yield from packed(parts)

    def packed(parts: list[tuple[int | None, int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        # A sequence takes the place of its longest part, which comes first in it.
        bins = sorted(best_fit([len(p[2]) + len(p[3]) for p in parts], capacities), key=lambda b: b[1][0])
        texts = [b"".join(parts[i][2] + parts[i][3] for i in own) for _, own in bins]
        spans = [[{"doc_id": parts[i][0], "start": parts[i][1], "length": len(parts[i][2])} for i in own] for _, own in bins]
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in bins], pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(spans, kind), pa.array(texts, pa.binary())],
            ["capacity", "used", "pieces", "text"])

    plain = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return plain.mapInArrow(pack, SCHEMA)
