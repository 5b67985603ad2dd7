"""Link documents whose sets of word shingles overlap, by Jaccard similarity.

Two sets of similarity t share a shingle among the first (1 - t) of each in any fixed order, so
documents that share one there are the only ones to compare. Shingles that many documents have
come last in that order, which keeps unrelated documents apart. How many have a shingle is estimated
with a count sketch of fixed size; a wrong estimate costs time, not links.

The documents around a shared shingle are then searched with a tree over count vectors: shingles
are hashed into groups, and the number in each group are the coordinates of a document. The sum
of the smaller coordinates of two points bounds the overlap of their sets, and with the largest
coordinates below a tree node it bounds that with all its documents. Only sets of documents that
pass are brought together and compared exactly. No pairs are listed: what leaves a comparison is
a spanning tree of its links, and the links of all comparisons are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.components import connect
from quoteflow.llm.words import mix, shingle_sets
from quoteflow.session import fresh_dir

#: Sets under 1024 shingles are counted in so many hash groups, each doubling in size doubles them.
GROUPS, LEAF = 256, 32
#: Counters of the sketch, in parts of so many. Each counts the shingles that hash to it.
COUNTERS, PART = 1 << 22, 1 << 16
#: Documents around a shingle are compared in blocks of about so many rows and shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 4_000_000
#: Columns of keys that a set has ahead of a key. Sets that agree in one of them have met already.
EARLIER = ["first", "before", "second_before"]


def set_codes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit name of each of the sets that lie behind each other, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def count_vector(shingles: np.ndarray) -> bytes:
    """Shingles per hash group; counts beyond 255 stay there, see ``overlap_bound``."""
    bits = max(GROUPS.bit_length() - 1, len(shingles).bit_length() - 2)
    return np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    for batch in batches:
        ids = batch.column("id").to_pylist()
        for first, hashes, counts in shingle_sets(batch.column("text"), size):
            yield ids[first:first + len(counts)], hashes, counts


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per document: id, n, code, counts; and per task the parts of its sketch, numbered by ``part``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, held = np.zeros(COUNTERS, np.int32), []

        def rows(ids, n, codes, vectors, parts) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(codes, pa.int64()),
                                               pa.array(vectors, pa.binary()), pa.array(parts, pa.int32())], ["id", "n", "code", "counts", "part"])

        def count() -> None:
            nonlocal held
            sketch[:] += np.bincount(np.concatenate([np.zeros(0, np.int64), *held]), minlength=COUNTERS).astype(np.int32)
            held = []

        for ids, hashes, counts in _sets(batches, size):
            own = np.split(hashes, np.cumsum(counts)[:-1])
            yield rows(ids, counts, set_codes(hashes, counts), [count_vector(s) for s in own], [None] * len(ids))
            held.append(_counter(hashes))
            if sum(map(len, held)) > 4_000_000:
                count()
        count()
        parts = np.minimum(sketch, 255).astype(np.uint8).reshape(-1, PART)
        none = [None] * len(parts)
        yield rows(none, none, none, [part.tobytes() for part in parts], range(len(parts)))

    return docs.mapInArrow(describe, "id long, n long, code long, counts binary, part int")


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - (COUNTERS.bit_length() - 1))).astype(np.int64)


def _frequency_levels(sketches: DataFrame, total: int) -> np.ndarray:
    """For every counter how far it is from an even spread of ``total`` shingles, in steps of 1/16 deviation.

    A shingle of a few documents already stands out, since leading ones come from the least counters.
    The sketches of all tasks are added up part by part; only one byte per counter reaches the driver.
    """
    usual = total / COUNTERS
    step = max(usual, 1) ** 0.5 / 16

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        for part, counts in sums.items():
            level = np.clip((counts - usual) / step + 64, 0, 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level.tobytes()], pa.binary())], ["part", "levels"])

    found = sketches.select("part", "counts").repartition("part").mapInArrow(add, "part int, levels binary").collect()
    return np.frombuffer(b"".join(bytes(r["levels"]) for r in sorted(found, key=lambda r: r["part"])), np.uint8)


def _rare_first(docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Rows (key, code, n, reach, *EARLIER): the leading shingles of every set, in order of frequency level and hash.

    ``reach`` is the size of the largest set that can be similar if it shares this shingle and none
    of those ahead of it. The earlier keys are the set's first shingle and the two before this one.
    The first shingle has none before it and bears the set's own code there, which no other set has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, hashes, counts in _sets(batches, size):
            codes = set_codes(hashes, counts)
            # Of equal sets in a task, the first one speaks for all.
            fresh = np.zeros(len(codes), bool)
            for i, code in enumerate(codes.tolist()):
                if counts[i] and code not in seen:
                    seen.add(code)
                    fresh[i] = True
            hashes, codes, counts = hashes[np.repeat(fresh, counts)], codes[fresh], counts[fresh]
            # The hashes of a set are sorted already, and a stable sort by level keeps that order.
            owner = np.repeat(np.arange(len(counts)), counts)
            hashes = hashes[np.argsort(owner * 256 + shared.value[_counter(hashes)], kind="stable")]
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            leading = place < np.repeat(counts - (percent * counts + 99) // 100 + 1, counts)
            keys, own = hashes.view(np.int64), codes[owner]
            earlier = [np.where(place > 0, keys[np.arange(len(keys)) - np.minimum(back, place)], own) for back in (place, 1, 2)]
            n = counts[owner]
            reach = (100 + percent) * (n - place) // percent - n
            columns = [keys, own, n.astype(np.int32), reach.astype(np.int32), *earlier]
            yield pa.RecordBatch.from_arrays([pa.array(c[leading]) for c in columns], ["key", "code", "n", "reach", *EARLIER])

    return docs.mapInArrow(lead, "key long, code long, n int, reach int, " + ", ".join(f"{c} long" for c in EARLIER))


def _alike(*columns: np.ndarray) -> np.ndarray:
    """For every row, the number of rows that are equal to it in all columns."""
    order = np.lexsort(columns)
    begins = np.zeros(len(order), bool)
    begins[:1] = True
    for c in columns:
        begins[1:] |= c[order][1:] != c[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(begins) - 1
    return np.bincount(group, minlength=1)[group]


def _met(name: np.ndarray, code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    rows = np.unique(np.stack([name, code, n]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(row) for row in rows], ["meeting", "code", "n"])


def _meetings(keys: DataFrame, partitions: int) -> DataFrame:
    """Rows (meeting, code, n): sets of similar size that share a key, named by one of them.

    Partitions are ranges of (key, code), so a key of many documents spreads over several. The
    first and last key of a partition may continue in another one and name their own meeting.

    Two sets need to meet only at the first key that they share. There, neither is larger than the
    other's reach, and they differ in all earlier keys. A set stays away from a key where this holds
    with no other set. Rows repeat where sets meet in several partitions.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if not parts:
            return
        key, code, n, reach, *earlier = (np.concatenate(c) for c in zip(*parts, strict=True))
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (code[1:] != code[:-1])
        key, code, n, reach, *earlier = (c[fresh] for c in (key, code, n.astype(np.int64), reach.astype(np.int64), *earlier))
        edge = (key == key[0]) | (key == key[-1])
        yield _met(key[edge], code[edge], n[edge])
        key, code, n, reach, *earlier = (c[~edge] for c in (key, code, n, reach, *earlier))
        if not len(key):
            return
        # Sets come by size. A run ends where no set so far reaches the next one.
        place = np.cumsum(np.append(True, key[1:] != key[:-1])) << 32
        begins = np.append(True, np.maximum.accumulate(place + reach)[:-1] < (place + n)[1:])
        run = np.cumsum(begins) - 1
        alone = np.bincount(run)[run] == 1
        run, code, n, *earlier = (c[~alone] for c in (run, code, n, *earlier))
        # How many sets of the run differ in all earlier keys, by inclusion and exclusion.
        new = sum((-1) ** k * _alike(run, *some) for k in range(len(earlier) + 1) for some in combinations(earlier, k)) > 0
        run, code, n = run[new], code[new], n[new]
        if len(run):
            starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
            yield _met(np.repeat(np.minimum.reduceat(code, starts), np.diff(np.append(starts, len(run)))), code, n)

    spread = keys.repartitionByRange(partitions, "key", "code").sortWithinPartitions("key", "n", "code")
    return spread.mapInArrow(meet, "meeting long, code long, n long")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Add ``block``; each two members of a meeting share at least one, however large it is."""
    sizes = members.groupBy("meeting").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles")).where("rows > 1")
    parts = F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    cut = members.join(sizes.select("meeting", parts.alias("parts")), "meeting").withColumn("own", F.expr("cast(pmod(xxhash64(code), parts) as int)"))
    return cut.withColumn("block", F.explode(F.expr("transform(sequence(0, parts - 1), p -> least(p, own) * parts + greatest(p, own))"))).drop("parts", "own")


def _runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each (meeting, block) of a sorted partition."""
    held: list[pa.RecordBatch] = []
    at = None
    for batch in batches:
        meeting, block = batch.column("meeting").to_numpy(), batch.column("block").to_numpy()
        cuts = np.flatnonzero((meeting[1:] != meeting[:-1]) | (block[1:] != block[:-1])) + 1
        for first, last in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if first == last:
                continue
            if held and at != (meeting[first], block[first]):
                yield pa.Table.from_batches(held).select(columns).combine_chunks()
                held = []
            at = (meeting[first], block[first])
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held).select(columns).combine_chunks()


def fold(vectors: np.ndarray, groups: int) -> np.ndarray:
    """Count vectors over fewer groups; neighbouring groups are added up."""
    return vectors.reshape(*vectors.shape[:-1], groups, -1).sum(axis=-1, dtype=np.int32)


def overlap_bound(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Largest possible overlap of sets, from count vectors over the same groups.

    It is the sum of the smaller coordinates, written as (n_a + n_b - distance) / 2, which also
    holds where counts were cut off at 255.
    """
    return (n_a + n_b - np.abs(a - b).sum(axis=-1, dtype=np.int64)) // 2


def near_points(vectors: list[np.ndarray], n: np.ndarray, percent: int) -> np.ndarray:
    """Which points have another one that may be similar, found with a tree over the points.

    The tree packs the points, ordered by set size, into leaves that keep the largest coordinates
    and the range of sizes of their points.
    """
    order = np.argsort(n, kind="stable")
    n = n[order]
    starts = np.arange(0, len(n), LEAF)
    leaves = []
    for start in starts:
        own = [vectors[i] for i in order[start:start + LEAF]]
        # The first is the smallest set and has the fewest groups.
        leaves.append(np.stack([fold(v, len(own[0])) for v in own]))
    tops = [leaf.max(axis=0) for leaf in leaves]
    full = [bool((top >= 255).any()) for top in tops]
    found = np.zeros(len(n), bool)
    for i, start in enumerate(starts):
        own = slice(start, start + LEAF)
        groups = leaves[i].shape[1]
        last = np.searchsorted(n[starts], n[own][-1] * 100 // percent, "right")
        for j in range(i, last):
            other = slice(starts[j], starts[j] + LEAF)
            if found[own].all() and found[other].all():
                continue
            # Overlap must reach percent / (100 + percent) of both sizes together.
            reach = np.minimum(tops[i], fold(tops[j], groups)).sum()
            if not full[i] and not full[j] and (100 + percent) * reach < percent * (n[start] + n[starts[j]]):
                continue
            bound = overlap_bound(leaves[i][:, None], fold(leaves[j], groups)[None], n[own, None], n[None, other])
            near = (100 + percent) * bound >= percent * (n[own, None] + n[None, other])
            if i == j:
                np.fill_diagonal(near, False)
            found[own] |= near.any(axis=1)
            found[other] |= near.any(axis=0)
    out = np.zeros(len(n), bool)
    out[order] = found
    return out


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (id, smallest id) of the groups that similar sets form, compared exactly."""
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    sets, n, ids = [sets[i] for i in order], n[order], ids[order]
    starts = np.cumsum(n) - n
    words, code = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(len(words), np.int32)
    group = np.arange(len(n))
    for i in range(len(n)):
        last = int(np.searchsorted(n, n[i] * 100 // percent, "right"))
        # Sets that are already in one group need no comparison.
        if last <= i + 1 or (group[i + 1:last] == group[i]).all():
            continue
        own = code[starts[i]:starts[i] + n[i]]
        marks[own] = 1
        shared = np.add.reduceat(marks[code[starts[i + 1]:starts[last - 1] + n[last - 1]]], starts[i + 1:last] - starts[i + 1])
        marks[own] = 0
        linked = np.flatnonzero(100 * shared >= percent * (n[i] + n[i + 1:last] - shared)) + i + 1
        joined = np.unique(group[linked])
        if len(joined):
            group[np.isin(group, joined)] = group[i]
    links = []
    for g in np.unique(group):
        own = ids[group == g]
        links += [(int(x), int(own.min())) for x in own if x != own.min()]
    return links


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Components of documents whose shingle sets have at least ``percent`` in common.

    Words are lower-cased in A-Z and split at ASCII white space; a text with fewer words than a
    shingle has one shingle of them all. Two documents link when 100 * intersection >= percent *
    union. Returns per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id that links reach, its own included. Null texts and texts
    without words link with nothing. Rows without an id take part; a component of such rows alone
    has a null id. No candidate is left out at any group size. Other columns are ignored.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    folder = fresh_dir(spark, "similar-documents")
    _describe(plain, shingle_words).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    documents = described.where("part is null")
    total, shingles = documents.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    levels = _frequency_levels(described.where("part is not null"), shingles)

    classes = documents.where("n > 0").groupBy("code").agg(F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("counts").alias("counts"))
    keys = _rare_first(plain, shingle_words, percent, levels)
    # Written, since their sizes and their rows are both read.
    _meetings(keys, max(16, total // 5000)).distinct().write.parquet(f"{folder}/meetings")
    # Blocks are cut before the wide count vectors join their rows.
    members = _in_blocks(spark.read.parquet(f"{folder}/meetings")).join(classes.select("code", "counts"), "code")

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["meeting", "block", "code", "n", "counts"]):
            points = [np.frombuffer(v, np.uint8) for v in run.column("counts").to_pylist()]
            near = pa.array(near_points(points, run.column("n").to_numpy(), percent))
            yield from run.select(["meeting", "block", "code"]).filter(near).to_batches()

    by_block = members.repartition("meeting", "block").sortWithinPartitions("meeting", "block")
    by_block.mapInArrow(screen, "meeting long, block int, code long").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, counts in _sets(batches, shingle_words):
            own = np.split(hashes, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(set_codes(hashes, counts)), pa.array([s.tobytes() for s in own], pa.binary())], ["code", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["code", "shingles"]):
            sets = [np.frombuffer(s, np.uint64) for s in run.column("shingles").to_pylist()]
            links = spanning_links(run.column("code").to_numpy(), sets, percent)
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])

    wanted = near.select("code").distinct().join(documents.groupBy("code").agg(F.min("id").alias("id")), "code").select("id")
    texts = plain.join(wanted.withColumnRenamed("id", "wanted"), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = texts.mapInArrow(whole_sets, "code long, shingles binary")
    together = near.join(sets, "code").repartition("meeting", "block").sortWithinPartitions("meeting", "block")
    together.mapInArrow(compare, "a long, b long").distinct().write.parquet(f"{folder}/links")

    components = connect(spark.read.parquet(f"{folder}/links"))
    # A component is named by the smallest document id of all its sets.
    named = classes.select("code", "first_id").join(components, F.col("code") == F.col("node"), "left").withColumn("root", F.coalesce("component", "code"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    roots = named.select("code", "root").join(smallest, "root").drop("root")
    return (documents.select("id", "n", "code").join(roots, "code", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
