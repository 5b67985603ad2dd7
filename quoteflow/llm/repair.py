"""Repair the turns of conversations, at the least cost, so that their roles follow a grammar.

The grammar is: nothing, or an optional system turn and then pairs of a user and an assistant turn.
A generalised LR parser reads each conversation with every edit tried at every turn. Its stacks form
one graph: stacks with equal tops are merged, and the cheapest edits that lead there are kept (of
equally cheap ones, those whose initials come first). At most four tops are alive at any time.

Edits: Keep a turn, Rerole it to user or assistant, Delete it, or Insert an empty turn before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.session import fresh_dir

#: Costs of the edits, and of each turn that stays although its text is cut off.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Tops of the stack: nothing yet, a system turn, a user turn without its answer, a complete pair.
TOPS = ["", "s", "u", "pair"]
#: Where the initial of the next turn leads. An answer and its question are reduced to a pair at once.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("pair", "u"): "u", ("u", "a"): "pair"}
ACCEPTED = {"", "pair"}

_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPAIRED = "conv_id long, position long, role string, text string, edit string"


def _inserted(top: str) -> Iterator[tuple[str, int]]:
    """Tops reached by inserting turns. More than two inserts in a row lead nowhere new."""
    yield top, 0
    for count in (1, 2):
        top = SHIFT.get((top, "u")) or SHIFT[top, "a"]
        yield top, count


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits) of the best edits for one turn between any two tops."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for start in TOPS:
        for top, count in _inserted(start):
            ways = [(top, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                ways += [(SHIFT.get((top, initial)), extra, "K"), *((SHIFT.get((top, role)), REROLE + extra, "R") for role in "ua")]
            for end, cost, letter in ways:
                if end is not None:
                    key, found = (TOPS.index(start), TOPS.index(end)), (cost + count * INSERT, "I" * count + letter)
                    best[key] = min(found, best.get(key, found))
    return [(*key, *found) for key, found in best.items()]


_FAULTS = [None, "blank", "duplicate", "truncated"]
_TABLE = {(initial, fault): _moves(initial, fault) for initial, fault in product(["s", "u", "a", ""], _FAULTS)}
_CHUNKS = ["I" * count + letter for count, letter in product(range(3), "KRD")]


class Parser:
    """Reads the turns of one conversation and finds the cheapest edits.

    Each turn adds four bytes of links to the graph, whatever its text. Edits that cover the same
    turns never begin with one another, so their order is that of the earlier edits, then of the
    latest ones; ranks keep it without comparing whole histories.
    """

    def __init__(self):
        self.alive = {0: (0, 0)}  # top: cost, rank of its edits
        self.links = bytearray()

    def read(self, initial: str, fault: str | None) -> None:
        found: dict[int, tuple[int, int, str, int]] = {}
        for start, end, cost, edits in _TABLE[initial if initial in ("s", "u", "a") else "", fault]:
            if start in self.alive:
                total, rank = self.alive[start]
                way = (total + cost, rank, edits, start)
                if end not in found or way < found[end]:
                    found[end] = way
        order = sorted(found, key=lambda top: found[top][1:3])
        self.alive = {top: (found[top][0], rank) for rank, top in enumerate(order)}
        link = bytearray(len(TOPS))
        for top, (_, _, edits, start) in found.items():
            link[top] = _CHUNKS.index(edits) * len(TOPS) + start
        self.links += link

    def finish(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits."""
        ends = [
            (cost + count * INSERT, rank, "I" * count, top)
            for top, (cost, rank) in self.alive.items() for end, count in _inserted(TOPS[top]) if end in ACCEPTED]
        cost, _, last, top = min(ends)
        edits = [last]
        for at in range(len(self.links) - len(TOPS), -1, -len(TOPS)):
            chunk, top = divmod(self.links[at + top], len(TOPS))
            edits.append(_CHUNKS[chunk])
        return cost, "".join(reversed(edits))


def mark_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation and name the first fault of each.

    Columns: conv_id, place (from 1), turn, role, text, fault. Turns come in order of ``turn``
    (nulls first), then role and text. ``fault`` is ``blank`` (nothing but white space),
    ``duplicate`` (role and text were there before), ``truncated`` (the last character that isn't
    white space is none of ``.!?``) or null.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    before = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    numbered = rows.withColumn("copy", F.row_number().over(before)).withColumn("place", F.row_number().over(order))
    return numbered.select("conv_id", F.col("place").cast("long").alias("place"), "turn", "role", "text", fault.alias("fault"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _table(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = [c.split() for c in columns.split(", ")]
    values = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    arrays = [pa.array(v, pa.int64() if kind == "long" else pa.string()) for v, (_, kind) in zip(values, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in kinds])


def _report(turns: Iterator[tuple]) -> tuple:
    """The columns of a report, from (conv_id, turn, initial, fault) in order."""
    parser, faults, illegal = Parser(), dict.fromkeys(_FAULTS, 0), 0
    first = last = before = None
    numbers = 0
    for _, turn, initial, fault in turns:
        if turn is not None and turn != last:
            first, last, numbers = (turn if last is None else first), turn, numbers + 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        faults[fault] += 1
        parser.read(initial, fault)
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *parser.finish()


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits that repair it.

    ``gaps`` counts turn numbers missing between the least and the greatest; ``blank``,
    ``duplicate`` and ``truncated`` count faults; ``illegal`` counts neighbours whose roles may not
    follow each other. ``audit`` holds the initials of the edits in order and ``cost`` their cost.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            found.append((conv, *_report(turns)))
            if len(found) == 1000:
                yield _table(found, _REPORT)
                found = []
        yield _table(found, _REPORT)

    slim = marked.select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    return slim.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(plan, _REPORT)


def _apply(audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """(role, text, edit) of every turn that stays or is new."""
    role = "user"
    for edit in audit:
        own, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            role = own if edit == "K" else role
            yield role, text, edit
            role = "assistant" if role.startswith("u") else "user"


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (from 1), role, text, edit (K, R or I).

    The turns of a conversation follow one another in one partition, in order. Texts are streamed,
    so a conversation of any length needs little memory.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            turns = ((role, text) for _, role, text in rows)
            _, audit = next(turns)
            for position, (role, text, edit) in enumerate(_apply(audit, turns), 1):
                found.append((conv, position, role, text, edit))
                size += len(text) + 100
                if size > 4 << 20:
                    yield _table(found, _REPAIRED)
                    found, size = [], 0
        yield _table(found, _REPAIRED)

    # The edits of a conversation come as a row before its first turn.
    edits = plans.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = marked.select("conv_id", "place", "role", "text").unionByName(edits)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(apply, _REPAIRED)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair a table of turns (conv_id, turn, role, text); other columns are ignored.

    Returns the report (see ``plan_repairs``) and the repaired turns (see ``apply_repairs``). Null
    roles and texts count as empty. A role counts by its first letter, and one that is neither s, u
    nor a has to change. Rows without a conversation id form one conversation. Repeated rows are
    duplicates, and texts of any length are read whole. An empty table gives two empty ones. Marked
    turns and plans are written to the shared folder, so that a lost executor costs one step.
    """
    spark, out = turns.sparkSession, fresh_dir(turns.sparkSession, "repairs")
    mark_faults(turns).write.parquet(f"{out}/marked")
    marked = spark.read.parquet(f"{out}/marked")
    plan_repairs(marked).write.parquet(f"{out}/plans")
    plans = spark.read.parquet(f"{out}/plans")
    return plans, apply_repairs(marked, plans)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the SHA-256 of its ``role:text`` lines, as ``apply_repairs`` returns them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            state, gap = hashlib.sha256(), b""
            for _, role, text in turns:
                state.update(gap + role.encode() + b":" + text.encode())
                gap = b"\n"
            found.append((conv, state.hexdigest()))
        yield _table(found, "conv_id long, repaired_sha256 string")

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
