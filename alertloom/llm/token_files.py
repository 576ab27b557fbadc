"""Read and write a corpus as binary token id shards, in which frequent tokens take one byte.

A token folder contains the files under ``shards`` and the Parquet table ``index``, which records
each file's order and the corpus offset of its first token. Each shard can be decoded
independently. The layout is as follows, with all numbers little-endian:

====================  ====================================================================
header                128 ASCII bytes: format, shard number, document/token/rank counts
document ids          int64 each
document lengths      int64 each, in tokens
rank table            uint32 each: the shard's token ids, most frequent first
null mask             one byte per document, 1 if its id is null
control bytes, data   the rank of each token, see ``varbyte``
terminator            a line feed
====================  ====================================================================
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split, substring, substring_index

from alertloom import folders
from alertloom.llm import varbyte
from alertloom.llm.batches import (
    lengths_to_offsets,
    pack_binary_array,
    cache_per_worker,
)
from alertloom.llm.ordering import map_ordered_runs, with_running_total
from alertloom.llm.tokenizing import ID_TYPE, Encoder, read_tokenizer
from alertloom.scaling.joins import lookup_join
from alertloom.scaling.reuse import materialize

FORMAT = "ranked-tokens-1"
HEADER_BYTES = 128
SHARD_TEXT_BYTES = 8 * 2**20

_INDEX_SCHEMA = (
    "file string, shard bigint, n_docs bigint, n_tokens bigint, start bigint"
)
_SHARD_TERMINATOR = "\n"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Write each full text's token ids plus ``end_id`` to a new folder, in ``doc_id`` order.

    A null or empty text yields only ``end_id``. All rows are written, including duplicates; null
    ids sort last, and other columns are dropped. The texts are shuffled once and tokenized once.
    The index is written last, so its presence marks the output as complete.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, Encoder, read_tokenizer(tokenizer_path), end_id
    )

    def build_shard(
        shard_id: int, doc_ids: pa.Array, texts: pa.Array
    ) -> pa.RecordBatch:
        token_ids, offsets, _ = get_encoder().encode(texts)
        return pa.record_batch(
            {"content": [encode_shard(shard_id, doc_ids, token_ids, offsets)]}
        )

    # The text writer preserves a string's raw bytes. Unlike writing files directly from tasks,
    # it supports any file system and never exposes output from failed task attempts.
    shards = map_ordered_runs(docs, build_shard, "content binary", shard_text_bytes)
    writer = shards.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        folders.join_path(folder, "shards"),
        compression="none",
        lineSep=_SHARD_TERMINATOR,
    )

    header = split(substring("content", 1, HEADER_BYTES).cast("string"), " ")
    header_fields = enumerate(["shard", "n_docs", "n_tokens"], start=1)
    shard_metadata = _read_shard_files(spark, folder).select(
        "file",
        *(
            header[position].cast("bigint").alias(name)
            for position, name in header_fields
        ),
    )
    index, _ = with_running_total(
        materialize(shard_metadata), "shard", "n_tokens", "start"
    )
    index.write.parquet(folders.join_path(folder, "index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds the original
    token ids as little-endian unsigned 32-bit integers.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(folders.join_path(folder, "index"))
    shards = lookup_join(
        _read_shard_files(spark, folder), index.select("file", "start"), ["file"]
    )
    return shards.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def encode_shard(
    shard_id: int, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Serialize a shard, excluding its terminator."""
    counts = np.bincount(token_ids)
    rank_to_id = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(len(counts), ID_TYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    header = f"{FORMAT} {shard_id} {len(doc_ids)} {len(token_ids)} {len(rank_to_id)}"
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.diff(offsets).astype("<i8"),
        rank_to_id.astype(ID_TYPE),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        *varbyte.encode(id_to_rank[token_ids]),
    ]
    return b"".join([f"{header:<{HEADER_BYTES - 1}}\n".encode(), *sections])


def decode_shard(content: bytes | pa.Buffer) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a complete shard file into document ids, token ids and document offsets."""
    data = np.frombuffer(content, np.uint8)
    if not data[:HEADER_BYTES].tobytes().startswith(f"{FORMAT} ".encode()):
        raise ValueError(f"not a file of the format {FORMAT}")
    n_docs, n_tokens, n_ranks = map(int, data[:HEADER_BYTES].tobytes().split()[2:])

    sizes = [
        8 * n_docs,
        8 * n_docs,
        4 * n_ranks,
        n_docs,
        varbyte.count_control_bytes(n_tokens),
    ]
    sections = np.split(data[HEADER_BYTES : -len(_SHARD_TERMINATOR)], np.cumsum(sizes))
    doc_ids, lengths, rank_to_id, null_mask, control, ranks = sections
    return (
        pa.array(doc_ids.copy().view("<i8"), mask=null_mask.view(bool)),
        rank_to_id.copy().view(ID_TYPE)[varbyte.decode(control, ranks, n_tokens)],
        lengths_to_offsets(lengths.view("<i8")),
    )


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(folders.join_path(folder, "shards"))
    file_name = substring_index("path", "/", -1)
    return files.filter(col("length") > 0).select(file_name.alias("file"), "content")


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, start in zip(
            batch["content"], batch["start"].to_numpy(), strict=True
        ):
            doc_ids, token_ids, offsets = decode_shard(content.as_buffer())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_binary_array(offsets, token_ids).cast(pa.binary()),
                }
            )
