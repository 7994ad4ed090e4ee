"""Token ids of documents in seekable files of independent zstandard frames.

A store is a folder of data files and an index table. A data file holds frames of
about a megabyte, each with the ids of some documents in ascending order of document
id, and ends with a seek table in the public seekable format of zstandard: a skippable
frame with the compressed and plain size of every frame and the low 32 bits of the
XXH64 of its plain bytes. Any zstandard reader can therefore decompress a whole file,
and the reader here decompresses and checks only frames that hold requested documents.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import cache, partial
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwise.llm.chunks import ChunkEncoder

FRAME_BYTES = 1 << 20
BATCH = 2000  # texts encoded at once
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and of its footer
_INDEX = "id bigint, shard int, file string, frame int, place bigint, n_tokens bigint, offset bigint, width int"


def _open(path: str):
    """File system and path in it, for a local path or any URI that pyarrow knows."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class FrameWriter:
    """Writes one data file."""

    def __init__(self, path: str):
        system, name = _open(path)
        system.create_dir(os.path.dirname(name), recursive=True)
        self.out, self.table, self.zstd = system.open_output_stream(name, compression=None), [], zstandard.ZstdCompressor(level=3)

    def add(self, plain: bytes) -> None:
        packed = self.zstd.compress(plain)
        self.out.write(packed)
        self.table.append(struct.pack("<III", len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        entries = b"".join(self.table)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries)
        self.out.write(struct.pack("<IBI", len(self.table), 0x80, _SEEKABLE))
        self.out.close()


class FrameReader:
    """Reads single frames of one data file and checks them against the seek table."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.file, self.path, self.zstd = system.open_input_file(name), path, zstandard.ZstdDecompressor()
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.sizes, self.starts = table, np.cumsum([0, *table[:, 0]])

    def frame(self, number: int) -> bytes:
        packed, size, check = map(int, self.sizes[number])
        plain = self.zstd.decompress(self.file.read_at(packed, int(self.starts[number])), max_output_size=size)
        if len(plain) != size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {number} of {self.path} is damaged")
        return plain


@cache
def _library_encoder(name: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(new: list[bytes]) -> Iterator[bytes]:
        for found in tokenizer.encode_batch_fast([c.decode("utf-8") for c in new], add_special_tokens=False):
            yield np.array(found.ids, dtype="<u4").tobytes()

    return ChunkEncoder(encode, lower=True)


def _encoded(name: str, end_id: int, bounds: np.ndarray, width: int, batches: Iterator[pa.RecordBatch]):
    encoder = _library_encoder(name)
    end = np.array([end_id], dtype=f"<u{width}").tobytes()
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for start in range(0, len(texts), BATCH):
            ids = batch.column(0).slice(start, BATCH)
            tokens = [t.astype(f"<u{width}").tobytes() + end for t in encoder.ids(texts.slice(start, BATCH))]
            shards = np.searchsorted(bounds, np.asarray(ids.fill_null(-(2**63))), side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids, pa.array(shards), pa.array(tokens, pa.binary())], ["id", "shard", "tokens"])


def _stored(folder: str, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the rows of one task to a file of its own; a repeated attempt writes another file."""
    path, writer, frame, size, offset, waiting = f"{folder}/{uuid.uuid4().hex}.zst", None, [], 0, 0, []

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal frame, size, waiting
        if waiting:
            writer.add(b"".join(frame))
            yield pa.RecordBatch.from_pylist(waiting, schema=schema)
        frame, size, waiting = [], 0, []

    schema = pa.schema([("id", pa.int64()), ("shard", pa.int32()), ("file", pa.string()), ("frame", pa.int32())]
                       + [(c, pa.int64()) for c in ("place", "n_tokens", "offset")] + [("width", pa.int32())])
    for batch in batches:
        for doc, shard, tokens in zip(batch.column(0), batch.column(1), batch.column(2)):
            writer, tokens, n = writer or FrameWriter(path), tokens.as_py(), len(tokens.as_py()) // width
            waiting.append({"id": doc.as_py(), "shard": shard.as_py(), "file": path, "frame": len(writer.table),
                            "place": size // width, "n_tokens": n, "offset": offset, "width": width})
            frame.append(tokens)
            size, offset = size + len(tokens), offset + n
            if size >= FRAME_BYTES:
                yield from flush()
    yield from flush()
    if writer:
        writer.close()


def write_token_store(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them to a new store at `folder`, which all executors must share.

    `tokenizer` is the path of a tokenizer file that lower-cases and drops white space;
    its library encodes the texts without special tokens, and `end_id` ends every
    document. Documents are stored in ascending order of their integer id, nulls first;
    rows with equal ids all stay, next to each other. Null and empty texts hold the end id
    alone. An empty table makes a store without files. Other columns are ignored.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    # As many files as the input has splits, with about equally many documents each.
    count = rows.rdd.getNumPartitions()
    shares = [k / count for k in range(1, count)]
    cuts = rows.select("id").approxQuantile("id", shares, 1 / (4 * count)) if shares else []
    bounds = np.array(sorted({ceil(c) for c in cuts}), dtype=np.int64)
    name = tokenizer.rstrip("/").rpartition("/")[2]
    encoded = rows.mapInArrow(partial(_encoded, name, end_id, bounds, width), "id bigint, shard int, tokens binary")
    placed = encoded.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("id")
    placed.mapInArrow(partial(_stored, f"{folder}/data", width), _INDEX).write.parquet(f"{folder}/index")


def _fetched(with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, at, plain = None, None, b""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if reader is None or reader.path != row["file"]:
                reader, at = FrameReader(row["file"]), None
            if at != row["frame"]:
                at, plain = row["frame"], reader.frame(row["frame"])
            start = row["place"] * row["width"]
            part = plain[start : start + row["n_tokens"] * row["width"]]
            tokens = np.frombuffer(part, f"<u{row['width']}").astype("<u4")
            out.append((tokens if with_ids else None, crc32(tokens.tobytes())))
        for start in range(0, len(out), 1000):
            tokens, crcs = zip(*out[start : start + 1000])
            columns = {c: batch.column(c).slice(start, 1000) for c in ("id", "start", "n_tokens")}
            columns["ids_crc32"] = pa.array(crcs, pa.int64())
            if with_ids:
                columns["token_ids"] = pa.array(tokens, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)


def read_token_store(spark: SparkSession, folder: str, wanted: DataFrame | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of a store, read from its data files: all, or those whose id is in `wanted`.

    Returns `doc_id`, `start` (ids of all documents before it), `n_tokens`, `ids_crc32`
    (of the ids as little-endian unsigned 32-bit integers) and, with `with_ids`, the array
    `token_ids`. Only frames that hold a requested document are decompressed.
    """
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    later, earlier = totals.alias("later"), totals.alias("earlier")
    bases = later.join(earlier, F.expr("earlier.shard < later.shard"), "left").groupBy("later.shard").agg(
        F.coalesce(F.sum("earlier.n"), F.lit(0)).alias("base")
    )
    if wanted is not None:
        index = index.join(wanted.select(F.col(wanted.columns[0]).alias("id")).distinct(), "id", "left_semi")
    rows = index.join(bases, "shard").select("id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "file", "frame", "place", "width")
    rows = rows.sortWithinPartitions("file", "frame", "place")
    schema = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", token_ids array<bigint>" * with_ids
    return rows.mapInArrow(partial(_fetched, with_ids), schema).withColumnRenamed("id", "doc_id")
