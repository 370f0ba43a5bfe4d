"""Read and write token IDs as Huffman-coded binary shards, sorted by ascending `doc_id`.

An output folder contains `code.bin`, the shards `shard-N.bin` and a Parquet table `manifest`.

- `code.bin`: a magic number, the block size, and a one-byte code length per token ID.
- A shard is a sequence of frames, each holding whole documents. A frame consists of a header
  (document count, bitstream size in bytes, checksum), a document table (ID, validity flag, token
  count), the bit offset of each token block, and the bitstream. All integers are little-endian.
- The manifest lists each frame's shard, byte range and position in the global token stream. It is
  written last, so a folder without it is incomplete.
"""

import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.llm.arrays import to_binary_array, slice_texts
from quillmeter.llm.huffman import CanonicalCode, compute_code_lengths
from quillmeter.llm.tokenizing import Encoder, use_small_batches
from quillmeter.operators.ranking import with_running_total
from quillmeter.scratch import materialize, temporarily
from quillmeter.session import add_package_to_worker_path, get_shuffle_partitions
from quillmeter.sources.files import (
    create_folder,
    exists,
    published,
    qualify_path,
    resolve,
)

MAGIC = b"QHUFTOK1"
TOKENS_PER_FRAME = 1 << 20

_CODE_HEADER = struct.Struct("<8sI")
_FRAME_HEADER = struct.Struct("<IQI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_FRAME_SCHEMA = "shard long, offset long, size long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class _Frame(NamedTuple):
    documents: np.ndarray
    checkpoints: np.ndarray
    bits: bytes


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    max_code_length: int = 20,
    block_size: int = 256,
) -> None:
    """Tokenize `docs` once and write the token IDs to `folder`, which must not exist yet.

    A single Huffman code is built from the global token counts. Documents with a null `doc_id`
    sort last, and ties are broken by a hash of the tokens. Empty input produces an empty manifest.

    A null or empty text is encoded as just the end token, and a long text gets its own frame.
    Duplicate rows are preserved. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, folder):
        raise FileExistsError(folder)
    create_folder(spark, folder)
    tokenized = docs.select(
        F.col("doc_id").cast("long"), encoder.packed_ids(spark).alias("ids")
    )
    tokenized = tokenized.withColumn("row", F.monotonically_increasing_id())
    with use_small_batches(spark), temporarily(tokenized, "ids") as materialized:
        lengths = compute_code_lengths(
            _count_token_ids(materialized, encoder), max_code_length
        )
        with published(folder, "code.bin") as stream:
            stream.write(_CODE_HEADER.pack(MAGIC, block_size) + lengths.tobytes())
        # The last two keys let range partitioning split a skewed ID or a heavily duplicated row.
        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("ids"), "row"
        write_shard = partial(
            _write_shard, folder, lengths, block_size, encoder.id_type
        )
        frames = materialized.orderBy(*sort_keys).mapInArrow(write_shard, _FRAME_SCHEMA)
        frames = materialize(frames.withColumn("block", F.col("shard")), "frames")
    manifest = with_running_total(frames, [], ["offset"], end=F.col("n_tokens"))
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    manifest.select("shard", "offset", "size", start, "end").write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is packed as little-endian unsigned 32-bit integers. A corrupt frame raises an error.
    """
    add_package_to_worker_path(spark)
    frames = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return frames.mapInArrow(
        partial(_read_frames, qualify_path(spark, folder)), _DOCUMENT_SCHEMA
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> np.ndarray:
    """Read tokens `[start, end)`, e.g. for one training step, decoding only the blocks needed."""
    folder = qualify_path(spark, folder)
    code, block_size = _read_code(folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    overlapping = manifest.filter((F.col("start") < end) & (F.col("end") > start))
    chunks = [np.empty(0, np.uint32)]
    for entry in overlapping.orderBy("start").collect():
        frame = _read_frame(folder, entry, block_size)
        local_start = max(start - entry.start, 0)
        local_end = min(end, entry.end) - entry.start
        block_offsets = frame.checkpoints[
            local_start // block_size : -(-local_end // block_size)
        ]
        ids = code.decode(frame.bits, block_offsets, block_size).ravel()
        chunks.append(ids[local_start % block_size :][: local_end - local_start])
    return np.concatenate(chunks)


def _count_token_ids(tokenized: DataFrame, encoder: Encoder) -> np.ndarray:
    """Count occurrences of each token ID. The vocabulary size bounds the rows collected."""
    id_count = encoder.id_count
    id_type = encoder.id_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(id_count, np.int64)
        for _, ids in _split_into_frames(batches, id_type):
            totals += np.bincount(ids, minlength=id_count)
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, total long"
    )
    counts = np.zeros(id_count, np.int64)
    for token_id, total in partial_counts.groupBy("id").sum("total").collect():
        counts[token_id] = total
    return counts


def _split_into_frames(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices of about `TOKENS_PER_FRAME` tokens, each with its flattened token IDs."""
    for batch in batches:
        for span in slice_texts(batch["ids"], TOKENS_PER_FRAME * id_type.itemsize):
            yield batch[span], np.frombuffer(
                b"".join(batch[span]["ids"].to_pylist()), id_type
            )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _write_shard(
    folder: str,
    lengths: np.ndarray,
    block_size: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frames = _split_into_frames(batches, id_type)
    if (first_frame := next(frames, None)) is None:
        return
    code = CanonicalCode(lengths)
    shard = TaskContext.get().partitionId()
    entries = []
    with published(folder, _shard_name(shard)) as stream:
        for rows, ids in chain([first_frame], frames):
            documents = np.empty(len(rows), _DOCUMENT_DTYPE)
            documents["doc_id"] = rows["doc_id"].fill_null(0)
            documents["has_id"] = rows["doc_id"].is_valid()
            documents["n_tokens"] = (
                pc.binary_length(rows["ids"]).to_numpy() // id_type.itemsize
            )
            bits, checkpoints = code.encode(ids, block_size)
            body = documents.tobytes() + checkpoints.astype("<u8").tobytes() + bits
            offset = stream.tell()
            size = stream.write(
                _FRAME_HEADER.pack(len(rows), len(bits), zlib.crc32(body)) + body
            )
            entries.append(
                {"shard": shard, "offset": offset, "size": size, "n_tokens": len(ids)}
            )
    yield pa.RecordBatch.from_pylist(entries)


def _read_code(folder: str) -> tuple[CanonicalCode, int]:
    file_system, path = resolve(f"{folder}/code.bin")
    with file_system.open_input_file(path) as stream:
        content = stream.read()
    magic, block_size = _CODE_HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError(f"{folder} holds no token files")
    return (
        CanonicalCode(np.frombuffer(content, np.uint8, offset=_CODE_HEADER.size)),
        block_size,
    )


def _read_frame(folder: str, entry: Mapping[str, int], block_size: int) -> _Frame:
    file_system, path = resolve(f"{folder}/{_shard_name(entry['shard'])}")
    with file_system.open_input_file(path) as stream:
        content = stream.read_at(entry["size"], entry["offset"])
    num_documents, bitstream_bytes, checksum = _FRAME_HEADER.unpack_from(content)
    body = content[_FRAME_HEADER.size :]
    if zlib.crc32(body) != checksum:
        raise ValueError(f"damaged frame at byte {entry['offset']} of {path}")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, num_documents)
    num_blocks = -(-int(documents["n_tokens"].sum()) // block_size)
    checkpoints = np.frombuffer(body, "<u8", num_blocks, documents.nbytes)
    return _Frame(documents, checkpoints, body[-bitstream_bytes:])


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code, block_size = _read_code(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        documents, checkpoints, bits = _read_frame(folder, entry, block_size)
        ids = (
            code.decode(bits, checkpoints, block_size).astype("<u4", order="C").ravel()
        )
        offsets = np.append(0, np.cumsum(documents["n_tokens"], dtype=np.int64))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
