"""Format conversations as training text with a mask over what the assistant says.

A turn is ``### role: text</turn>`` and a line feed. Inside roles and texts a backslash goes before
every backslash, before ``#`` after ``#`` and before ``/`` after ``<``, so neither ``##`` nor
``</`` can occur there and the marks are never mistaken; removing the backslashes restores the
text. In roles, ``:`` gets one as well.

Formatting works on whole columns: the places of all bytes in the output follow from cumulative
lengths, and headers, texts and end marks are copied into one preallocated buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.words import text_bytes

END = b"</turn>\n"
_ESCAPED = re.compile(rb"\\(.)", re.DOTALL)
_HEADER = re.compile(rb"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
#: Rows are assembled in slices of about so many bytes of text.
SLICE_BYTES = 8 << 20


def _needs_escape(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    before = np.zeros_like(data)
    before[1:] = data[:-1]
    before[starts[starts < len(data)]] = 0
    return (data == 92) | ((data == 35) & (before == 35)) | ((data == 47) & (before == 60))


def escape(text: bytes, also: bytes = b"") -> bytes:
    """The escaped form of one text."""
    out = re.sub(rb"\\|(?<=#)#|(?<=<)/", rb"\\\g<0>", text)
    return out.replace(also, b"\\" + also) if also else out


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1", text) if b"\\" in text else text


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Output bytes of all turns, offsets of the turns, and start and end of each text in them."""
    data, offsets = text_bytes(texts)
    coded = roles.cast(pa.string()).fill_null("").dictionary_encode()
    headers = [b"### " + escape(r.encode(), b":") + b": " for r in coded.dictionary.to_pylist()]
    role = coded.indices.to_numpy(zero_copy_only=False)
    head = np.array([len(h) for h in headers], dtype=np.int64)[role]

    extra = _needs_escape(data, offsets[:-1])
    escapes = np.concatenate([[0], np.cumsum(extra)])
    lengths = np.diff(offsets) + escapes[offsets[1:]] - escapes[offsets[:-1]]
    turns = np.concatenate([[0], np.cumsum(head + lengths + len(END))])
    begin = turns[:-1] + head
    out = np.full(turns[-1], 92, dtype=np.uint8)
    shift = np.repeat(begin - offsets[:-1] - escapes[offsets[:-1]], np.diff(offsets))
    out[np.arange(len(data)) + escapes[1:] + shift] = data
    for k, header in enumerate(headers):
        out[turns[:-1][role == k][:, None] + np.arange(len(header))] = np.frombuffer(header, np.uint8)
    out[(turns[1:] - len(END))[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    return out, turns, begin, begin + lengths


def format_conversations(turns: DataFrame, learn_from: str = "assistant", part_bytes: int = 64 << 20) -> DataFrame:
    """One row per conversation: ``conv_id``, ``part``, ``formatted``, ``loss_spans``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    number, then role and text; null roles and texts count as empty, rows without a conversation
    id form one of their own. ``loss_spans`` are the (start, end) byte offsets in ``formatted`` of
    the texts whose role is ``learn_from``. A conversation beyond ``part_bytes`` continues in
    further parts, numbered from 0 and cut between turns, so that no task holds a whole one. An
    empty table gives no rows.
    """
    def emit(key: int | None, part: int, pieces: list[bytes], spans: list[np.ndarray]) -> pa.RecordBatch:
        joined = np.concatenate(spans) if spans else np.zeros((0, 2), np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(joined[:, 0]), pa.array(joined[:, 1])], ["start", "end"])
        return pa.RecordBatch.from_arrays(
            [pa.array([key], pa.int64()), pa.array([part], pa.int32()), pa.array([b"".join(pieces)], pa.binary()).cast(pa.string()),
             pa.ListArray.from_arrays(pa.array([0, len(joined)], pa.int32()), pairs)],
            ["conv_id", "part", "formatted", "loss_spans"])

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, part, size = None, 0, 0
        pieces: list[bytes] = []
        spans: list[np.ndarray] = []
        for batch in (s for b in batches for s in _slices(b)):
            out, bounds, begin, end = assemble(batch.column("role"), batch.column("text"))
            learned = batch.column("role").to_numpy(zero_copy_only=False) == learn_from
            keys = batch.column("conv_id")
            codes = keys.fill_null(0).to_numpy(zero_copy_only=False)
            missing = keys.is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((codes[1:] != codes[:-1]) | (missing[1:] != missing[:-1])) + 1
            for first, last in zip([0, *cuts], [*cuts, len(codes)], strict=True):
                key = keys[int(first)].as_py()
                if pieces and (key != at or size >= part_bytes):
                    yield emit(at, part, pieces, spans)
                    part = part + 1 if key == at else 0
                    pieces, spans, size = [], [], 0
                at = key
                own = np.flatnonzero(learned[first:last]) + first
                spans.append(np.stack([begin[own], end[own]], axis=1) - bounds[first] + size)
                pieces.append(out[bounds[first]:bounds[last]].tobytes())
                size += int(bounds[last] - bounds[first])
        if pieces:
            yield emit(at, part, pieces, spans)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(form, "conv_id long, part int, formatted string, loss_spans array<struct<start: long, end: long>>")


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(batch.column("text").cast(pa.large_binary()).fill_null(b"").to_pandas().str.len().to_numpy(dtype=np.int64)) if batch.num_rows else []
    first = 0
    while first < batch.num_rows:
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def parse_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The (role, text) turns of a formatted conversation or part."""
    out = []
    for turn in formatted.split(END)[:-1]:
        header = _HEADER.match(turn)
        out.append((unescape(header[1]), unescape(turn[header.end():])))
    return out


def digest(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read from its text and loss spans.

    ``turns_sha256`` is over role, line feed, text and line feed of every turn and ``loss_sha256``
    over the texts under the mask, both unescaped; ``loss_chars`` counts the latter's characters.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            for key, text, spans in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").cast(pa.binary()).to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                if state is None or key != at:
                    if state is not None:
                        yield finish(at, *state)
                    at, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = parse_turns(text)
                state[0] += len(turns)
                state[1].update(b"".join(role + b"\n" + said + b"\n" for role, said in turns))
                learned = b"".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                state[2] += len(learned.decode())
                state[3].update(learned)
                state[4] += len(text.decode())
        if state is not None:
            yield finish(at, *state)

    def finish(key, n_turns, turns, loss_chars, loss, chars) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([key], pa.int64()), pa.array([n_turns]), pa.array([turns.hexdigest()]), pa.array([loss_chars]), pa.array([loss.hexdigest()]), pa.array([chars])],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
