"""Store token ids as patched frame-of-reference (PFOR) blocks, in ascending ``doc_id`` order.

A folder contains one binary shard per document range and a ``manifest.json`` listing the shards in
order. Each shard consists of its blocks (see ``frames``) followed by an index of little-endian
64-bit integers, which allows random access to any token range::

    byte offset of each block, and the end offset of the last block
    per document: doc_id, 1 if the id is null, number of tokens
    number of blocks | number of documents | "PFORIDS1"

Each task attempt writes its own file. The manifest is written last and lists only files from
attempts that Spark accepted, so a lost executor can leave an orphaned file but cannot corrupt
the output.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.llm import arrays, corpus
from cinetill.llm.arrays import Ragged
from cinetill.llm.frames import BLOCK_SIZE, decode_blocks, encode_blocks
from cinetill.llm.tokenizing import TOKEN_DTYPE, make_document_encoder
from cinetill.sources import files

MANIFEST = "manifest.json"

_MAGIC = b"PFORIDS1"
_INT64_DTYPE = np.dtype("<i8")
_TRAILER_BYTES = 2 * _INT64_DTYPE.itemsize + len(_MAGIC)
_TOKENS_PER_BATCH = 2048 * BLOCK_SIZE


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them as shards to ``folder``.

    Writes one shard per shuffle partition. Null or empty text produces only ``end_id``. Null ids
    sort last, rows with the same id are ordered by text hash, and duplicate rows are preserved.
    Empty input produces a manifest with no shards. Executors must be able to access ``folder``
    through Arrow. Raises ``FileExistsError`` if it already contains a manifest.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if MANIFEST in files.list_names(spark, folder):
        raise FileExistsError(f"{folder}/{MANIFEST}")
    encode = make_document_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encode(batches)
        if first_chunk := next(chunks, None):
            name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.pfor"
            fs, base_path = _resolve_filesystem(folder)
            fs.create_dir(base_path)
            with fs.open_output_stream(f"{base_path}/{name}") as file:
                stats = _write_shard(file, chain([first_chunk], chunks), percentile)
            yield pa.RecordBatch.from_pylist([{"name": name, **stats}])

    # Break ties by input partition id so that heavily duplicated rows do not cause partition skew.
    keyed_df = documents.select(
        corpus.row_key(),
        F.spark_partition_id().alias("origin"),
        corpus.text().alias("text"),
    )
    sorted_df = keyed_df.repartitionByRange("key", "origin").sortWithinPartitions("key")
    shards_df = sorted_df.select("key.doc_id", "text").mapInArrow(
        write_partition, "name string, documents long, tokens long"
    )
    shards = [shard.asDict() for shard in sorted(shards_df.collect())]
    files.create_text_atomically(
        spark, f"{folder}/{MANIFEST}", json.dumps({"shards": shards}, indent=1)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every document, using one task per shard.

    ``start`` is the document's global token offset; ``ids`` holds little-endian 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)
    shards = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))["shards"]
    token_offsets = list(accumulate((shard["tokens"] for shard in shards), initial=0))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(folder)
        for shard_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with fs.open_input_file(f"{base_path}/{shards[shard_id]['name']}") as file:
                yield from ShardReader(file).documents(token_offsets[shard_id])

    shard_ids_df = spark.range(0, len(shards), numPartitions=max(len(shards), 1))
    return shard_ids_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for an open shard; document ``i`` starts at token ``bounds[i]``."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(index_end, 0))
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete shard of token ids.")
        n_blocks, n_documents = np.frombuffer(trailer, _INT64_DTYPE, 2).tolist()
        index_bytes = (n_blocks + 1 + 3 * n_documents) * _INT64_DTYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), _INT64_DTYPE
        )
        doc_ids, null_flags, lengths = index[n_blocks + 1 :].reshape(-1, 3).T
        self._file = file
        self._block_starts = index[: n_blocks + 1]
        self.doc_ids = pa.array(doc_ids, mask=null_flags == 1)
        self.bounds = np.append(0, np.cumsum(lengths))

    def tokens(self, begin: int, end: int) -> np.ndarray:
        """Return the tokens in ``[begin, end)``, reading only the blocks that contain them."""
        offsets = self._block_starts[begin // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(Ragged(data, offsets - offsets[0]))[begin % BLOCK_SIZE :][
            : end - begin
        ]

    def documents(self, token_offset: int) -> Iterator[pa.RecordBatch]:
        """Read all documents in order; ``token_offset`` is the token count of preceding shards."""
        for chunk in arrays.chunk_by_lengths(np.diff(self.bounds), _TOKENS_PER_BATCH):
            bounds = self.bounds[chunk.start : chunk.stop + 1]
            token_ids = Ragged(self.tokens(bounds[0], bounds[-1]), bounds - bounds[0])
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[chunk],
                    "start": token_offset + bounds[:-1],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_binaries(),
                }
            )


def _write_shard(
    file: pa.NativeFile, chunks: Iterable[tuple[pa.Array, Ragged]], percentile: float
) -> dict[str, int]:
    """Stream blocks to a file as they fill up, then append the index."""
    block_sizes = [np.zeros(1, np.int64)]
    doc_entries = []

    def write_blocks(token_ids: np.ndarray) -> None:
        for begin in range(0, len(token_ids), _TOKENS_PER_BATCH):
            blocks = encode_blocks(
                token_ids[begin : begin + _TOKENS_PER_BATCH], percentile
            )
            file.write(blocks.values)
            block_sizes.append(blocks.lengths)

    remainder = np.empty(0, TOKEN_DTYPE)
    for doc_ids, token_ids in chunks:
        doc_entries.append(
            np.column_stack(
                [doc_ids.fill_null(0), doc_ids.is_null(), token_ids.lengths]
            )
        )
        buffer = np.append(remainder, token_ids.values)
        full_blocks, remainder = np.split(
            buffer, [len(buffer) - len(buffer) % BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(remainder)

    block_starts = np.cumsum(np.concatenate(block_sizes))
    doc_entries = np.concatenate(doc_entries)
    counts = [len(block_starts) - 1, len(doc_entries)]
    file.write(
        np.concatenate([block_starts, doc_entries.ravel(), counts]).astype(_INT64_DTYPE)
    )
    file.write(_MAGIC)
    return {"documents": len(doc_entries), "tokens": int(doc_entries[:, 2].sum())}


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(folder, safe=":/@").replace("s3a://", "s3://", 1))
