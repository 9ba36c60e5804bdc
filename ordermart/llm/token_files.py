"""Read and write a tokenized corpus as compact binary files, sorted by document id.

Each token id is replaced by its corpus-wide frequency rank, so the 256 most frequent tokens take a
single data byte. Ranks are encoded with `varbyte`. The folder layout is (all little-endian):

- `ids_by_rank.bin`: the token id of each rank, 32 bits each.
- `blocks/stretch=*/`: block files, whose paths sort in document order. A block contains a
  `_HEADER`, its documents' ids (64 bits) and token counts (32 bits), the control bytes and the
  data bytes. It ends with `_END_MARKER` and a line feed; any `_END_MARKER` inside the block is
  escaped by appending a zero byte.
- `index/`: Parquet with each `file`, its `first_doc_id`, `n_tokens`, and the corpus token offsets
  of the file (`start`) and its segment (`stretch_start`). It is written last, so its presence
  marks the output as complete.

A *segment* (the `stretch` column) is a run of rows that are also consecutive in global `doc_id`
order. Input that arrives in long segments is written without shuffling its tokens; any other input
is range-partitioned first.

Blocks go through Spark's text writer and reader, which preserve bytes. This supports any storage
that Spark can write to, leaves no orphan files after failed or duplicate task attempts, and lets a
file of any size be split across tasks and read one block at a time.
"""

import struct
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import arrays, varbyte
from ordermart.llm.frames import (
    Batches,
    map_batches,
    deduplicate_by_doc_id,
    store,
    select_text_columns,
)
from ordermart.llm.token_ids import TextEncoder
from ordermart.operators.joins import join_lookup
from ordermart.operators.ordered import with_previous_row, with_running_totals
from ordermart.sources import files
from ordermart.sources.scratch import scratch_scope

# `_MAGIC`, the block's token offset in its segment, and its document, token and data byte counts.
_HEADER = struct.Struct("<4sQIII")
_MAGIC = b"TKB2"
_END_MARKER = b"\x1eEND"
_BLOCK_DELIMITER = f"{_END_MARKER.decode()}\n"

_TOKENIZE_BATCH_BYTES = 1 << 21
_BLOCK_BYTES = 1 << 18
# Each segment gets its own files, so more segments per partition would create many small files.
_SEGMENTS_PER_PARTITION = 8
# Number of low bits in `place` that hold the row's index within its partition.
_ROW_BITS = 33

_BLOCKS_SCHEMA = "stretch string, first_doc_id long, block binary"
_SIZES_SCHEMA = "file string, first_doc_id long, n_tokens long, before long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class _Block(NamedTuple):
    doc_ids: np.ndarray
    counts: np.ndarray
    control: np.ndarray
    data: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    blocks_per_file: int = 256,
) -> None:
    """Tokenize documents (`doc_id`, `text`) into a new `folder`, appending `end_id` to each.

    Null or empty text produces only `end_id`. Null and duplicate document ids are handled by
    `deduplicate_by_doc_id`. A block holds about 150 KB, or a single larger document.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_count = max(TextEncoder(tokenizer_json).id_count(), end_id + 1)
    width = np.min_scalar_type(id_count - 1)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    tokenize = partial(
        _tokenize, description=tokenizer_broadcast, end_id=end_id, width=width
    )

    with scratch_scope(spark):
        tokens = map_batches(
            deduplicate_by_doc_id(select_text_columns(docs)),
            tokenize,
            "doc_id long, ids binary",
        )
        tokens = tokens.withColumn("place", F.monotonically_increasing_id())
        tokens = store(tokens, compression="zstd")

        ids_by_rank = _rank_ids_by_frequency(tokens, id_count, width)
        files.write_bytes(
            spark, f"{folder}/ids_by_rank.bin", ids_by_rank.astype("<u4").tobytes()
        )
        pack = partial(
            _pack_blocks, ranks=np.argsort(ids_by_rank).astype(np.uint32), width=width
        )
        blocks = map_batches(_split_into_segments(tokens), pack, _BLOCKS_SCHEMA)
        blocks = blocks.sortWithinPartitions("stretch", "first_doc_id")
        writer = blocks.select(
            "stretch", F.col("block").cast("string")
        ).write.partitionBy("stretch")
        writer = writer.option("maxRecordsPerFile", blocks_per_file)
        writer.text(f"{folder}/blocks", compression="none", lineSep=_BLOCK_DELIMITER)
        _build_block_index(_read_blocks(spark, folder)).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset), `n_tokens` and `ids` (`<u4` bytes)."""
    ids_by_rank = np.frombuffer(
        files.read_bytes(spark, f"{folder}/ids_by_rank.bin"), "<u4"
    )
    segment_starts = spark.read.parquet(f"{folder}/index").select(
        "file", "stretch_start"
    )
    blocks = join_lookup(
        _read_blocks(spark, folder), segment_starts, "file", how="inner"
    )
    return map_batches(
        blocks, partial(_unpack_blocks, ids_by_rank=ids_by_rank), _DOCUMENTS_SCHEMA
    )


def _rank_ids_by_frequency(
    tokens: DataFrame, id_count: int, width: np.dtype
) -> np.ndarray:
    """Return all token ids by descending frequency, then ascending id. Collects one row per id."""
    count = partial(_count_ids, id_count=id_count, width=width)
    totals = (
        map_batches(tokens.select("ids"), count, "id long, uses long")
        .groupBy("id")
        .sum("uses")
    )
    frequencies = np.zeros(id_count, np.int64)
    for id_, total in totals.collect():
        frequencies[id_] = total
    return np.argsort(-frequencies, kind="stable")


def _split_into_segments(tokens: DataFrame) -> DataFrame:
    """Arrange rows in long segments, each starting where `opens` is true or `place` has a gap."""
    is_start = ~(F.col("previous.place") + 1).eqNullSafe(F.col("place"))
    starts = with_previous_row(
        tokens.drop("ids"), [], ["doc_id"], ["place"], where=is_start
    )
    segment_counts = starts.groupBy(F.shiftright("place", _ROW_BITS)).count()
    if segment_counts.filter(F.col("count") > _SEGMENTS_PER_PARTITION).isEmpty():
        starts = F.broadcast(starts.select("place", F.lit(True).alias("opens")))
        return tokens.join(starts, "place", "left").fillna({"opens": False})
    sorted_df = (
        tokens.drop("place").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    return sorted_df.withColumns(
        {"place": F.monotonically_increasing_id(), "opens": F.lit(False)}
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(
        f"{folder}/blocks", lineSep=_BLOCK_DELIMITER, recursiveFileLookup=True
    )
    file = F.substring_index("_metadata.file_path", "/", -2)
    return lines.select(
        file.alias("file"), F.col("value").cast("binary").alias("block")
    )


def _build_block_index(blocks: DataFrame) -> DataFrame:
    aggregates = (F.min("first_doc_id"), F.sum("n_tokens"), F.min("before"))
    sizes = map_batches(blocks, _compute_block_sizes, _SIZES_SCHEMA)
    sizes = store(sizes.groupBy("file").agg(*aggregates).toDF(*sizes.columns))
    running_totals = with_running_totals(
        sizes, [], ["first_doc_id"], end=F.col("n_tokens")
    )
    start = F.col("end") - F.col("n_tokens")
    offset_columns = {"start": start, "stretch_start": start - F.col("before")}
    return running_totals.withColumns(offset_columns).drop("before", "end")


_get_cached_encoder = lru_cache(maxsize=1)(TextEncoder)


def _tokenize(
    batches: Batches, description: Broadcast, end_id: int, width: np.dtype
) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text", _TOKENIZE_BATCH_BYTES):
        ids, offsets = _get_cached_encoder(description.value).encode(batch["text"])
        terminated_ids = np.insert(ids.astype(width), offsets[1:], end_id)
        ids = arrays.to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _count_ids(batches: Batches, id_count: int, width: np.dtype) -> Batches:
    counts = np.zeros(id_count, np.int64)
    for batch in arrays.split_batches_by_bytes(batches, "ids", _BLOCK_BYTES):
        counts += np.bincount(
            arrays.flatten_bytes(batch["ids"])[0].view(width), minlength=id_count
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _pack_blocks(batches: Batches, ranks: np.ndarray, width: np.dtype) -> Batches:
    # No row id directly follows the sentinel -2, so a task's first row always starts a segment.
    segment_key = None
    token_offset = 0
    last_row_id = -2
    for batch in arrays.split_batches_by_bytes(batches, "ids", _BLOCK_BYTES):
        row_ids = batch["place"].to_numpy()
        is_start = np.asarray(batch["opens"]) | (
            np.diff(row_ids, prepend=last_row_id) != 1
        )
        last_row_id = row_ids[-1]
        for start, count in zip(*arrays.runs_from_breaks(is_start[1:], len(is_start))):
            doc_id = batch["doc_id"][start].as_py()
            if is_start[start]:
                segment_key = f"{doc_id + 2**63:016x}"
                token_offset = 0
            block = _encode(batch.slice(start, count), ranks, width)
            line = _serialize_block(token_offset, block)
            yield pa.record_batch(
                {"stretch": [segment_key], "first_doc_id": [doc_id], "block": [line]}
            )
            token_offset += int(block.counts.sum())


def _encode(documents: pa.RecordBatch, ranks: np.ndarray, width: np.dtype) -> _Block:
    ids, offsets = arrays.flatten_bytes(documents["ids"])
    counts = (np.diff(offsets) // width.itemsize).astype("<u4")
    doc_ids = documents["doc_id"].to_numpy().astype("<i8")
    return _Block(doc_ids, counts, *varbyte.encode(ranks.take(ids.view(width))))


def _serialize_block(token_offset: int, block: _Block) -> bytes:
    header = _HEADER.pack(
        _MAGIC, token_offset, len(block.doc_ids), block.counts.sum(), len(block.data)
    )
    return b"".join([header, *block]).replace(_END_MARKER, _END_MARKER + b"\0")


def _parse_block(line: pa.BinaryScalar) -> tuple[int, _Block]:
    """Parse a serialized block, returning its token offset within its segment and the block."""
    content = line.as_py().replace(_END_MARKER + b"\0", _END_MARKER)
    if not content.startswith(_MAGIC):
        raise ValueError("the file holds something other than blocks of tokens")
    _, token_offset, n_docs, n_tokens, n_data_bytes = _HEADER.unpack_from(content)
    counts = (n_docs, n_docs, varbyte.control_size(n_tokens), n_data_bytes)
    fields, byte_offset = [], _HEADER.size
    for dtype, count in zip(("<i8", "<u4", "u1", "u1"), counts):
        fields.append(np.frombuffer(content, dtype, count, byte_offset))
        byte_offset += fields[-1].nbytes
    return token_offset, _Block(*fields)


def _compute_block_sizes(batches: Batches) -> Batches:
    for batch in batches:
        token_offsets, blocks = zip(*map(_parse_block, batch["block"]))
        yield pa.record_batch(
            {
                "file": batch["file"],
                "first_doc_id": [int(block.doc_ids[0]) for block in blocks],
                "n_tokens": [int(block.counts.sum()) for block in blocks],
                "before": token_offsets,
            }
        )


def _unpack_blocks(batches: Batches, ids_by_rank: np.ndarray) -> Batches:
    for batch in batches:
        for line, segment_start in zip(
            batch["block"], batch["stretch_start"].to_pylist()
        ):
            token_offset, block = _parse_block(line)
            offsets = arrays.lengths_to_offsets(block.counts)
            ids = ids_by_rank.take(
                varbyte.decode(block.control, block.data, offsets[-1])
            )
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids.copy(),
                    "start": segment_start + token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.to_binary_array(ids, offsets),
                }
            )
