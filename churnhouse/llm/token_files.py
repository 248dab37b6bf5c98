"""Token ids in compressed binary files with random access to documents.

A file holds one independent zstandard frame per document, in document order.
A frame decompresses to the ids as little-endian unsigned 32-bit integers. After
the frames come two skippable frames, which every zstandard reader passes over:
the documents' ids (signed 64-bit), then the seek table of the zstandard
seekable format. For each frame the table gives the compressed size, the
decompressed size and a checksum (the low 32 bits of XXH64 of the decompressed
data). A reader finds a document's frame from the end of the file and
decompresses nothing else.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnhouse.llm.batches import map_batches, text_list
from churnhouse.llm.bpe import load_tokenizer
from churnhouse.llm.rank_encoding import rank_encoder

SEEK_TABLE = 0x184D2A5E
DOCUMENT_IDS = 0x184D2A51
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
#: Stands for a NULL document id.
NO_ID = -(2**63)


class FrameWriter:
    """Writes documents to one file; the file appears under its name when closed."""

    def __init__(self, folder: str, name: str):
        self._files, root = fs.FileSystem.from_uri(folder)
        self._path = f"{root}/{name}"
        self._draft = f"{root}/_{uuid.uuid4().hex}"
        self._out = self._files.open_output_stream(self._draft)
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._entries: list[bytes] = []
        self._ids: list[int] = []

    def add(self, doc_id: int | None, data: bytes) -> None:
        frame = self._compress(data)
        self._out.write(frame)
        self._entries.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self._ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        ids = np.array(self._ids, dtype="<i8").tobytes()
        table = b"".join(self._entries) + struct.pack("<IBI", len(self._entries), HAS_CHECKSUMS, SEEKABLE)
        for magic, content in ((DOCUMENT_IDS, ids), (SEEK_TABLE, table)):
            self._out.write(struct.pack("<II", magic, len(content)) + content)
        self._out.close()
        self._files.move(self._draft, self._path)


class FrameReader:
    """Reads documents of one file by their place in it."""

    def __init__(self, folder: str, name: str):
        files, root = fs.FileSystem.from_uri(folder)
        self._in = files.open_input_file(f"{root}/{name}")
        size = self._in.size()
        count, flags, magic = struct.unpack("<IBI", self._in.read_at(9, size - 9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError(f"{name} has no seek table with checksums")
        at = size - 9 - 12 * count
        self.entries = np.frombuffer(self._in.read_at(12 * count, at), dtype="<u4").reshape(-1, 3)
        self.ids = np.frombuffer(self._in.read_at(8 * count, at - 8 - 8 * count), dtype="<i8")
        self.starts = np.concatenate(([0], np.cumsum(self.entries[:, 0], dtype=np.int64)))
        self._decompress = zstandard.ZstdDecompressor().decompress

    def read(self, place: int) -> bytes:
        """The ids of the document at ``place``, checked against its checksum."""
        packed, full, checksum = (int(x) for x in self.entries[place])
        data = self._decompress(self._in.read_at(packed, int(self.starts[place])), max_output_size=full)
        if len(data) != full or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.ids[place]} is damaged")
        return data

    def close(self) -> None:
        self._in.close()


def file_name(part: int) -> str:
    return f"tokens-{part:06d}.zst"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, append ``end_id`` and write files in ascending id order.

    ``folder`` is a new folder on storage that all executors share. Returns the
    manifest, stored beside the files: ``part``, ``n_docs``, ``n_tokens`` and
    ``start`` (ids in all files before it). A repeated task writes the same file
    again under the same name, so lost executors leave no trace. NULL and empty
    texts hold the end id alone; NULL document ids come first; rows with equal
    ids are all written; an empty table gives an empty manifest.
    """
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    shared = load_tokenizer(docs.sparkSession, tokenizer_path)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n_docs, n_tokens = rank_encoder(shared.value), None, 0, 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), text_list(batch["text"])):
                writer = writer or FrameWriter(folder, file_name(part))
                data = encoder.encode(text) + end
                writer.add(doc_id, data)
                n_docs, n_tokens = n_docs + 1, n_tokens + len(data) // 4
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    written = ordered.mapInArrow(write, "part bigint, n_docs bigint, n_tokens bigint")
    written.write.parquet(f"{folder}/manifest")
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = docs.sparkSession.read.parquet(f"{folder}/manifest")
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents read back from the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``. With
    ``doc_ids`` only those documents are decompressed."""

    def make():
        def each(batch: pa.RecordBatch):
            for part, start in zip(batch["part"].to_pylist(), batch["start"].to_pylist()):
                yield from _read_file(folder, part, start, doc_ids)

        return each

    parts = manifest.select("part", "start").repartition(max(1, manifest.count()), "part")
    return map_batches(parts, make, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>")


def _read_file(folder: str, part: int, start: int, doc_ids: list[int] | None) -> Iterator[dict]:
    reader = FrameReader(folder, file_name(part))
    starts = start + np.concatenate(([0], np.cumsum(reader.entries[:, 1] // 4, dtype=np.int64)))
    places = range(len(reader.ids)) if doc_ids is None else np.flatnonzero(np.isin(reader.ids, doc_ids)).tolist()
    for first in range(0, len(places), 1000):
        chosen = places[first : first + 1000]
        data = [reader.read(place) for place in chosen]
        ends = np.cumsum([0, *(len(d) // 4 for d in data)], dtype=np.int32)
        ids = pa.array(np.frombuffer(b"".join(data), dtype=np.int32))
        yield {
            "doc_id": [None if reader.ids[p] == NO_ID else int(reader.ids[p]) for p in chosen],
            "start": [int(starts[p]) for p in chosen],
            "n_tokens": [len(d) // 4 for d in data],
            "ids_crc32": [zlib.crc32(d) for d in data],
            "ids": pa.ListArray.from_arrays(pa.array(ends), ids),
        }
    reader.close()
