"""Token files: one zstandard frame per document and a seek table at the end.

A file holds the frames of consecutive documents, each the token ids of one document as
little-endian unsigned 32-bit integers. Two skippable frames follow: the document ids (64-bit
integers) and the seek table of the public seekable format, with compressed size, size and
checksum (the low 32 bits of XXH64 of the content) of every frame. Any zstandard decoder can read
a whole file; ``read_documents`` fetches single ones.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quoteflow.llm.encoding import TextEncoder

_SEEK_FRAME, _ID_FRAME, _SEEK_END = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
#: Stands for a missing document id in a file.
NO_ID = -(1 << 63)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


@lru_cache(maxsize=1)
def _encoder(path: str, words_apart: bool) -> TextEncoder:
    """A Python worker runs many tasks and keeps the words that it has encoded."""
    return TextEncoder(path, words_apart)


class TokenFileWriter:
    """Writes one token file, document by document."""

    def __init__(self, sink):
        self.sink, self.entries, self.ids = sink, [], []
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=False)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        frame = self.compressor.compress(data)
        self.sink.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.sink.write(struct.pack("<II", _ID_FRAME, len(ids)) + ids)
        table = np.array(self.entries, _ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), 0x80, _SEEK_END)
        self.sink.write(struct.pack("<II", _SEEK_FRAME, len(table)) + table)


class TokenFile:
    """Reads a token file from any seekable source."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEK_END or not flags & 0x80:
            raise ValueError("not a token file: it has no seek table with checksums")
        source.seek(end - 9 - count * _ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(count * _ENTRY.itemsize), _ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        source.seek(int(self.offsets[-1]) + 8)
        self.doc_ids = np.frombuffer(source.read(8 * count), "<i8")
        self.decompressor = zstandard.ZstdDecompressor()

    def tokens(self, k: int) -> np.ndarray:
        """Token ids of the k-th document; raises ValueError if its checksum is wrong."""
        self.source.seek(int(self.offsets[k]))
        data = self.decompressor.decompress(self.source.read(int(self.entries["packed"][k])), max_output_size=int(self.entries["size"][k]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["check"][k]:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(data, "<u4")


def write_token_files(docs: DataFrame, out: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", words_apart: bool = False, documents_per_file: int = 20_000) -> DataFrame:
    """Encode every text, append ``end_id`` and write token files in the order of document ids.

    ``words_apart`` may be set for tokenizers that drop white space and makes encoding faster.
    ``out`` is a new folder that all executors share, as a path or URI. Returns its manifest,
    ordered by ``file_no``: path, n_documents, n_tokens. Null texts are empty; rows without an id
    come first, and rows that share one are ordered by their text. A task writes its file under
    a name of its own before renaming it, so repeated and lost tasks leave whole files only;
    files that the manifest does not name are leftovers of such tasks. An empty table gives an
    empty manifest.
    """
    files = max(1, -(-docs.count() // documents_per_file))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = filesystem(out)
        number = TaskContext.get().partitionId()
        path, writer, total = f"{folder}/{number:06d}-{uuid.uuid4().hex}.zst", None, 0
        partial = f"{path}.partial"
        encoder = _encoder(tokenizer_path, words_apart)
        for batch in batches:
            for part in (batch.slice(first, 1000) for first in range(0, batch.num_rows, 1000)):
                if writer is None:
                    store.create_dir(folder)
                    sink = store.open_output_stream(partial)
                    writer = TokenFileWriter(sink)
                ids, offsets = encoder.encode(part.column("text").fill_null(""))
                for k, doc in enumerate(part.column("id").to_pylist()):
                    writer.add(doc, np.append(ids[offsets[k]:offsets[k + 1]], np.uint32(end_id)))
                total += len(ids) + part.num_rows
        if writer is not None:
            writer.close()
            sink.close()
            store.move(partial, path)
            yield pa.RecordBatch.from_pydict({"file_no": pa.array([number], pa.int32()), "path": [path.rsplit("/", 1)[1]],
                                              "n_documents": pa.array([len(writer.ids)], pa.int64()), "n_tokens": pa.array([total], pa.int64())})

    plain = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    ordered = plain.repartitionByRange(files, "id").sortWithinPartitions("id", "text")
    manifest = ordered.mapInArrow(write, "file_no int, path string, n_documents long, n_tokens long")
    manifest.write.parquet(f"{out}/manifest")
    return docs.sparkSession.read.parquet(f"{out}/manifest").orderBy("file_no")


def read_token_files(spark: SparkSession, out: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start, token_ids (an array).

    ``start`` counts the ids of all documents before it.
    """
    return _scan(spark, out, lambda ids: ids, pa.list_(pa.uint32()), "token_ids array<long>")


def token_digests(spark: SparkSession, out: str) -> DataFrame:
    """Per document: doc_id, start, n_tokens, ids_crc32 (of the ids as 32-bit integers)."""
    return _scan(spark, out, None, None, "n_tokens long, ids_crc32 long")


def _scan(spark: SparkSession, out: str, value, kind, columns: str) -> DataFrame:
    manifest = spark.read.parquet(f"{out}/manifest")
    # One row per file: far fewer than documents.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "base")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = filesystem(out)
        for path, base in ((p, b) for batch in batches for p, b in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            with store.open_input_file(f"{folder}/{path}") as source:
                file = TokenFile(source)
                starts = base + np.concatenate([[0], np.cumsum(file.entries["size"] // 4, dtype=np.int64)])
                for first in range(0, len(file.doc_ids), 1024):
                    rows = range(first, min(first + 1024, len(file.doc_ids)))
                    own = file.doc_ids[rows.start:rows.stop]
                    found = [pa.array(own, mask=own == NO_ID), pa.array(starts[rows.start:rows.stop])]
                    if value is None:
                        tokens = [file.tokens(k) for k in rows]
                        found += [pa.array([len(t) for t in tokens], pa.int64()), pa.array([zlib.crc32(t.tobytes()) for t in tokens], pa.int64())]
                    else:
                        found.append(pa.array([value(file.tokens(k)) for k in rows], kind).cast(pa.list_(pa.int64())))
                    yield pa.RecordBatch.from_arrays(found, ["doc_id", "start", *(c.split()[0] for c in columns.split(", "))])

    spread = files.repartition(max(1, min(manifest.count(), 10_000)), "path")
    return spread.mapInArrow(read, f"doc_id long, start long, {columns}")


def read_documents(path: str, positions: list[int]) -> list[np.ndarray]:
    """Token ids of single documents of one file, decompressing nothing else."""
    store, name = filesystem(path)
    with store.open_input_file(name) as source:
        file = TokenFile(source)
        return [file.tokens(k) for k in positions]
