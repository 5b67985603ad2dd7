"""Order documents so that every stretch of the corpus holds its sources in target proportions.

Each source's documents form blocks of equal size. Pfair scheduling gives the k-th block of a
source with weight w (its share of all blocks) the window from floor(k / w) to ceil((k + 1) / w),
and serving the earliest deadline among the released blocks keeps each source within one block
of its exact share at any point. With whole-number shares the schedule repeats after as many
slots as the shares sum to, so one small table places every block of any corpus.

Sources too small for a slot in each period form one stream with the share of them all. Its
documents are ordered so that each source in it keeps its own target weight.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from quoteflow.session import fresh_dir

_TABLE = "__name string, __share long, __slots array<long>"
_NO_SOURCE, _OTHERS = "no source", "others"
#: Key of ``shares`` for the sources without a share of their own.
OTHERS = (_OTHERS,)
#: Documents of a source are numbered in so many ranges side by side, whatever the source's size.
RANGES = 1024


def pfair_slots(shares: list[int]) -> list[list[int]]:
    """Slots of each source's blocks in one period of ``sum(shares)`` slots."""
    total = sum(shares)
    waiting = sorted((k * total // p, -(-(k + 1) * total // p), s, k) for s, p in enumerate(shares) for k in range(p))
    ready: list[tuple[int, int, int]] = []
    out, released = [[0] * p for p in shares], 0
    for slot in range(total):
        while released < total and waiting[released][0] <= slot:
            heapq.heappush(ready, waiting[released][1:])
            released += 1
        _, source, k = heapq.heappop(ready)
        out[source][k] = slot
    return out


def tempered_shares(docs: DataFrame, source_col: str = "source", text_col: str = "text", exponent: float = 0.7,
                    resolution: int = 1000, max_sources: int = 400) -> dict[str | None | tuple, int]:
    """Whole-number shares in proportion to each source's characters to the power ``exponent``.

    An exponent under 1 lifts small sources. The shares sum to about ``resolution``. Sources due
    less than 1, and those after the ``max_sources`` largest, have the sum of their shares under
    ``OTHERS``, at least 1; ``mix_sources`` weighs them one by one.
    """
    size = F.sum(F.coalesce(F.length(f"`{text_col}`"), F.lit(0)) + 1)
    path = fresh_dir(docs.sparkSession, "source-sizes")
    (docs.groupBy(F.col(f"`{source_col}`").cast("string").alias("source")).agg(size.cast("double").alias("size"))
     .withColumn("weight", F.pow("size", F.lit(exponent))).write.parquet(path))
    sizes = docs.sparkSession.read.parquet(path)
    total, count = sizes.agg(F.sum("weight"), F.count("*")).first()
    if not count:
        return {}
    largest = sizes.where(F.col("weight") * resolution >= total).orderBy(F.desc("size"), "source").limit(max_sources).collect()
    shares = {r["source"]: max(1, round(resolution * r["weight"] / total)) for r in largest}
    if count > len(largest):
        shares[OTHERS] = max(1, round(resolution * (1 - sum(r["weight"] for r in largest) / total)))
    return shares


def _weighted_order(keyed: DataFrame, exponent: float) -> DataFrame:
    """Let the documents of the merged sources follow each other at their sources' weights.

    A source of size n and weight n ** exponent lasts n ** (1 - exponent) units of time, over which
    the hash of the id spreads its documents evenly.
    """
    path = fresh_dir(keyed.sparkSession, "source-times")
    (keyed.where(F.col("__stream") == _OTHERS).groupBy("__source").agg(F.pow(F.sum("__size").cast("double"), F.lit(1 - exponent)).alias("__time"))
     .write.parquet(path))
    times = keyed.sparkSession.read.parquet(path)
    longest = times.agg(F.max("__time")).first()[0] or 1.0
    # Rows of other streams match nothing; their keys differ so that they don't meet in one task.
    key = F.when(F.col("__stream") == _OTHERS, F.col("__source")).otherwise(F.col("__order").cast("string"))
    timed = keyed.withColumn("__key", key).join(times.withColumnRenamed("__source", "__key"), "__key", "left")
    place = F.shiftrightunsigned("__order", 11) / float(1 << 53) * F.col("__time") / longest
    # The highest ten of these 50 bits are the range.
    return timed.withColumn("__order", F.coalesce(F.floor(place * float(1 << 50)).cast("long"), F.col("__order"))).drop("__key", "__time")


def mix_sources(docs: DataFrame, shares: dict[str | None | tuple, int], other_share: int = 1, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", block_chars: int = 65_536,
                exponent: float = 0.7) -> DataFrame:
    """Add each document's place in the mix; sort by ``mix_slot``, ``mix_offset`` to apply it.

    ``shares`` are whole-number target weights by source (None: rows without a source); sources
    that it leaves out are mixed as one with ``other_share``. With a share under ``OTHERS``, that
    replaces ``other_share``, and each of them has the weight of its characters to the power
    ``exponent`` within it. Within a source, documents come in an order shuffled by id. A block is ``block_chars`` characters of a source (each document
    counts one more, so empty and null texts take part). Added columns, which replace input
    columns of the same names: ``mix_block`` (number of the block in its source), ``mix_release``
    and ``mix_deadline`` (its window, in slots), ``mix_slot`` (the slot it got) and
    ``mix_offset`` (characters of the source before the document). Every row is kept once. When
    a source runs out, its slots stay empty and the others keep their proportions.
    """
    weighted = OTHERS in shares
    other_share = shares.get(OTHERS, other_share)
    shares = {name: share for name, share in shares.items() if name != OTHERS}
    slots = pfair_slots([*shares.values(), other_share])
    period = sum(shares.values()) + other_share
    names = [_NO_SOURCE if name is None else f"={name}" for name in shares] + [_OTHERS]
    rows = list(zip(names, [*shares.values(), other_share], slots, strict=True))
    # One row per listed source, and as many slots as the shares sum to.
    table = F.broadcast(docs.sparkSession.createDataFrame(rows, _TABLE))

    added = ["mix_block", "mix_release", "mix_deadline", "mix_slot", "mix_offset"]
    kept = [c for c in docs.columns if c not in added]
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit(_NO_SOURCE))
    order = F.xxhash64(F.col(f"`{id_col}`"), F.lit(1))
    keyed = docs.select(
        *(F.col(f"`{c}`") for c in kept), F.when(name.isin(names), name).otherwise(_OTHERS).alias("__stream"),
        order.alias("__order"), name.alias("__source"), (F.coalesce(F.length(f"`{text_col}`"), F.lit(0)) + 1).cast("long").alias("__size"),
    )
    if weighted:
        keyed = _weighted_order(keyed, exponent)
    keyed = keyed.withColumn("__range", F.pmod(F.shiftright("__order", 40), F.lit(RANGES))).drop("__source")
    sums = keyed.groupBy("__stream", "__range").agg(F.sum("__size").alias("__sum"))
    before = Window.partitionBy("__stream").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("__stream", "__range", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    inside = (Window.partitionBy("__stream", "__range").orderBy("__order", f"`{id_col}`", "__size", F.xxhash64(f"`{text_col}`"))
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (keyed.withColumn("__inside", F.coalesce(F.sum("__size").over(inside), F.lit(0)))
              .join(starts, ["__stream", "__range"]).join(table, F.col("__stream") == F.col("__name")))
    offset = F.col("__start") + F.col("__inside")
    placed = placed.withColumn("mix_offset", offset).withColumn("mix_block", F.expr(f"mix_offset div {block_chars}"))
    return placed.select(
        *(F.col(f"`{c}`") for c in kept), "mix_block",
        F.expr(f"mix_block * {period} div __share").alias("mix_release"),
        F.expr(f"((mix_block + 1) * {period} + __share - 1) div __share").alias("mix_deadline"),
        F.expr(f"mix_block div __share * {period} + __slots[cast(mix_block % __share as int)]").alias("mix_slot"),
        "mix_offset",
    )


def in_mixed_order(docs: DataFrame, shares: dict[str | None | tuple, int], **options) -> DataFrame:
    """The documents themselves in the order of the mix, so that files written from them follow it."""
    mixed = mix_sources(docs, shares, **options)
    return mixed.orderBy("mix_slot", "mix_offset").select(*(F.col(f"`{c}`") for c in docs.columns))
