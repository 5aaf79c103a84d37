"""Export token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map::

    <folder>/shard-000000.arrow ...    range-partitioned by doc_id, in ascending order
    <folder>/manifest/                 Parquet, one row per shard; written last

Documents are terminated with the EOS token (`end_id`) and packed contiguously, so they may span
sequences. Only the last sequence of a shard is padded. Each row of a file is one sequence:

    input_ids    fixed-size list of uint16, or of uint32 for larger vocabularies
    mask         fixed-size list of booleans; false on padding
    doc_ids      ids of the documents that start in this sequence
    doc_offsets  start offset of each of those documents within the sequence

The EOS token may also occur inside a text, so the last two columns define document boundaries.
"""

from __future__ import annotations

import itertools
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, spark_partition_id, xxhash64

from leafleague.llm.batches import batches_of, prefix_sums, sanitize_text
from leafleague.llm.tables import read_texts
from leafleague.llm.vocabularies import (
    TOKENIZER_SLICE_BYTES,
    MemoizedFunction,
    TokenizerFile,
)
from leafleague.operators.ordering import RunningSum, with_window_measures
from leafleague.sources.files import Folder
from leafleague.sources.scratch import scratch_path, stage
from leafleague.sources.tables import SourceLike

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 2048
SHARD_TEXT_BYTES = 64 * 2**20
BATCH_IDS = 2**19

_SHARD_SCHEMA = (
    "file string, n_docs bigint, n_ids bigint, n_sequences bigint, shard_no bigint"
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)


@dataclass(frozen=True)
class _TokenChunk:
    """Contiguous token ids, with the ids and offsets of the documents that start among them."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    def __add__(self, other: _TokenChunk) -> _TokenChunk:
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.starts, other.starts + len(self.ids)]),
        )

    def cut(self, offset: int) -> tuple[_TokenChunk, _TokenChunk]:
        doc_idx = np.searchsorted(self.starts, offset)
        return (
            _TokenChunk(
                self.ids[:offset], self.doc_ids[:doc_idx], self.starts[:doc_idx]
            ),
            _TokenChunk(
                self.ids[offset:],
                self.doc_ids[doc_idx:],
                self.starts[doc_idx:] - offset,
            ),
        )


class TokenShard:
    """Random-access reader for the sequences in one shard. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, pyarrow.fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        self._file = pa.ipc.open_file(source)
        self._per_batch = int(self._file.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_batch_idx = self._file.num_record_batches - 1
        return (
            last_batch_idx * self._per_batch
            + self._file.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and mask of one sequence as zero-copy views."""
        batch_idx, row_idx = divmod(range(len(self))[number], self._per_batch)
        batch = self._file.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["mask"][row_idx].values,
        )

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each document's id and token ids in file order."""
        doc_id, segments = None, []
        for batch_idx in range(self._file.num_record_batches):
            chunk = _from_batch(self._file.get_batch(batch_idx))
            continuation, *new_segments = np.split(chunk.ids, chunk.starts)
            if segments:
                segments.append(continuation)
            for next_doc_id, segment in zip(
                chunk.doc_ids.to_pylist(), new_segments, strict=True
            ):
                if segments:
                    yield doc_id, np.concatenate(segments)
                doc_id, segments = next_doc_id, [segment]
        yield doc_id, np.concatenate(segments)


def write_token_files(
    docs_df: DataFrame,
    output: str | None = None,
    *,
    tokenizer: str = TOKENIZER,
    end_id: int = END_ID,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> str:
    """Tokenize each `text`, write the ids to a new folder in `doc_id` order, and return its path.

    Null or empty text is encoded as just `end_id`. Every row is written, including duplicates. Null
    ids sort first; rows with the same id are ordered by text hash and may span several shards.
    Empty input produces no shards. Each shard is written to a temporary file and renamed once
    complete, so failed or duplicate task attempts are safe.
    """
    spark = docs_df.sparkSession
    output_dir = Folder(spark, output or scratch_path(spark, "tokens"))
    if output_dir.find("*"):
        raise FileExistsError(f"{output_dir.path} is not empty.")
    folder = output_dir.path
    tokenizer_file = TokenizerFile.read(tokenizer)
    id_type = (
        pa.uint16()
        if max(tokenizer_file.open().size - 1, end_id) < 2**16
        else pa.uint32()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"shard-{TaskContext.get().partitionId():06d}.arrow"
        chunks = _encode_batches(batches, tokenizer_file, id_type, end_id)
        yield from _write_shard(chunks, folder, file_name, sequence_length)

    sorted_df = _partition_into_shards(docs_df, shard_text_bytes)
    # The sort fills the executor heap, leaving little memory for large Arrow batches.
    with batches_of(spark, TOKENIZER_SLICE_BYTES):
        shards_df = stage(sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA))
    cumulative_df = with_window_measures(
        shards_df, [], ["shard_no"], ids_so_far=RunningSum(col("n_ids"))
    )
    manifest_df = cumulative_df.selectExpr(
        *shards_df.columns, "ids_so_far - n_ids AS start"
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return folder


def read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files and return one index row per document.

    `start` is the document's global token offset, excluding padding. `n_tokens` includes the EOS
    token, and `ids_crc32` is the checksum of the ids as little-endian 32-bit integers.
    """
    folder = Folder(spark, folder).path

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            doc_stats = _iter_document_stats(
                TokenShard(f"{folder}/{shard['file']}"), shard["start"]
            )
            for rows in itertools.batched(doc_stats, 10_000):
                yield pa.record_batch(list(zip(*rows, strict=True)), _DOCUMENT_SCHEMA)

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), expr("int(shard_no)")
    )
    return partitioned_df.mapInArrow(
        index_shards, ", ".join(f"{name} bigint" for name in _DOCUMENT_SCHEMA.names)
    )


def export_token_ids(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    tokenizer: str = TOKENIZER,
    end_id: int = END_ID,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write all documents as Arrow files of token sequences and return the document index."""
    folder = write_token_files(
        read_texts(spark, data),
        output,
        tokenizer=tokenizer,
        end_id=end_id,
        sequence_length=sequence_length,
    )
    return read_document_index(spark, folder)


def _partition_into_shards(docs_df: DataFrame, shard_text_bytes: int) -> DataFrame:
    """Return `doc_id` and `text`, sorted in file order with one range partition per shard."""
    total_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(total_bytes / shard_text_bytes),
        min(parallelism, total_bytes // TOKENIZER_SLICE_BYTES),
    )
    # Range partitioning cannot split equal keys. These split rows that share an id, even exact duplicates.
    tie_breakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    return (
        docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumns(tie_breakers)
        .repartitionByRange(num_shards, "doc_id", *tie_breakers)
        .sortWithinPartitions("doc_id", "text_hash", "text")
        .drop(*tie_breakers)
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer_file: TokenizerFile,
    id_type: pa.DataType,
    end_id: int,
) -> Iterator[_TokenChunk]:
    tokenizer = tokenizer_file.open()
    encode = MemoizedFunction(tokenizer.encode, pa.list_(id_type))
    for batch in batches:
        pre_tokens = tokenizer.split(batch["text"].cast(pa.string()))
        encoded = encode(pre_tokens.values)
        doc_offsets = prefix_sums(encoded.value_lengths().to_numpy())[
            pre_tokens.offsets
        ]
        ids = np.insert(encoded.flatten().to_numpy(), doc_offsets[1:], end_id)
        yield _TokenChunk(
            ids, batch["doc_id"], doc_offsets[:-1] + np.arange(batch.num_rows)
        )
        pa.default_memory_pool().release_unused()


def _write_shard(
    chunks: Iterator[_TokenChunk], folder: str, file_name: str, sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Write one shard file and yield its manifest row. Do nothing if the input is empty."""
    sequences_per_batch = max(BATCH_IDS // sequence_length, 1)
    batches = (
        _to_batch(chunk, sequence_length)
        for chunk in _rechunk(chunks, sequences_per_batch * sequence_length)
    )
    first_batch = next(batches, None)
    if first_batch is None:
        return
    schema = first_batch.schema.with_metadata(
        {"sequences_per_batch": str(sequences_per_batch)}
    )
    totals = {"n_docs": 0, "n_ids": 0, "n_sequences": 0}
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)
            totals["n_docs"] += len(batch["doc_ids"].values)
            totals["n_ids"] += batch["mask"].values.true_count
            totals["n_sequences"] += batch.num_rows
    filesystem.move(temp_path, f"{path}/{file_name}")
    shard_no = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pylist(
        [{"file": file_name, **totals, "shard_no": shard_no}]
    )


def _rechunk(chunks: Iterator[_TokenChunk], chunk_size: int) -> Iterator[_TokenChunk]:
    """Regroup token ids into chunks of `chunk_size`. The last chunk may be shorter."""
    buffer = None
    for chunk in chunks:
        buffer = buffer + chunk if buffer else chunk
        while len(buffer.ids) > chunk_size:
            full_chunk, buffer = buffer.cut(chunk_size)
            yield full_chunk
    if buffer:
        yield buffer


def _to_batch(chunk: _TokenChunk, sequence_length: int) -> pa.RecordBatch:
    padding = (0, -len(chunk.ids) % sequence_length)
    ids = np.pad(chunk.ids, padding)
    mask = np.pad(np.ones(len(chunk.ids), bool), padding)
    list_offsets = np.searchsorted(
        chunk.starts, np.arange(0, len(ids) + 1, sequence_length)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(ids), sequence_length
            ),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), sequence_length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, chunk.doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(
                list_offsets, (chunk.starts % sequence_length).astype(np.int32)
            ),
        }
    )


def _from_batch(batch: pa.RecordBatch) -> _TokenChunk:
    ids = batch["input_ids"]
    offsets = batch["doc_offsets"]
    sequence_starts = offsets.value_parent_indices().to_numpy() * ids.type.list_size
    return _TokenChunk(
        ids.flatten().to_numpy()[: batch["mask"].flatten().true_count],
        batch["doc_ids"].flatten(),
        sequence_starts + offsets.flatten().to_numpy(),
    )


def _iter_document_stats(
    shard: TokenShard, start: int
) -> Iterator[tuple[int | None, int, int, int]]:
    for doc_id, ids in shard.documents():
        yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))
        start += len(ids)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a local path or an unescaped Hadoop-style URI."""
    if not urlsplit(uri).scheme:
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://"), safe="/:@")
    )
