"""Token ids in compact files: patched frame-of-reference blocks with an index.

A block holds whole documents of about BLOCK_IDS ids. It stores its smallest id
once, the differences to it packed at the width that fits most of them, and the
few that need more bits in an exception list. Blocks are rows of Parquet files in
ascending doc_id order, so Spark commits them, and any block can be read alone.
The index holds the number of ids before each file's part of the order.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.lake import fresh_folder
from reviewlake.llm.chunked_text import ChunkedEncoder
from reviewlake.llm.workers import kept, slices
from reviewlake.shipping import ship_by_value

# Ids after which a block is closed.
BLOCK_IDS = 16_384
# Share of a block's ids that the packed width must fit.
FITTING = 0.9
_BLOCK = ("part int, first long, low long, width int, n int, packed binary, odd_at binary, odd binary, "
          "doc_ids array<long>, sizes array<int>")
_BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("low", pa.int64()), ("width", pa.int32()),
                           ("n", pa.int32()), ("packed", pa.binary()), ("odd_at", pa.binary()), ("odd", pa.binary()),
                           ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32()))])


def _squeezed(numbers: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of each number, one after the other. Eight numbers fill `width` bytes."""
    lanes = np.zeros(len(numbers) + -len(numbers) % 8, np.uint64)
    lanes[:len(numbers)] = numbers & np.uint64((1 << width) - 1)
    lanes = np.ascontiguousarray(lanes.reshape(-1, 8).T)
    out = np.zeros((width, lanes.shape[1]), np.uint8)
    for i, lane in enumerate(lanes):
        at, shift = divmod(i * width, 8)
        lane <<= np.uint64(shift)
        for byte in range(at, -(-(i + 1) * width // 8)):
            out[byte] |= lane.astype(np.uint8)
            lane >>= np.uint64(8)
    return out.T.tobytes()[:-(-len(numbers) * width // 8)]


def _spread(packed: bytes, width: int, n: int) -> np.ndarray:
    """The `n` numbers of `_squeezed`."""
    data = np.zeros(-(-n // 8) * width, np.uint8)
    data[:len(packed)] = np.frombuffer(packed, np.uint8)
    data = data.reshape(-(-n // 8), width).T.astype(np.uint64)
    out = np.zeros((-(-n // 8), 8), np.uint32)
    for i in range(8):
        at, shift = divmod(i * width, 8)
        lane = np.zeros(len(out), np.uint64)
        for byte in range(at, -(-(i + 1) * width // 8)):
            lane |= data[byte] << np.uint64(8 * (byte - at))
        out[:, i] = lane >> np.uint64(shift) & np.uint64((1 << width) - 1)
    return out.ravel()[:n]


def pack(ids: np.ndarray) -> dict:
    """One patched frame-of-reference block of unsigned 32-bit ids."""
    low = int(ids.min()) if len(ids) else 0
    rest = ids.astype(np.uint32) - np.uint32(low)
    width = int(np.partition(rest, int((len(rest) - 1) * FITTING))[int((len(rest) - 1) * FITTING)]).bit_length() if len(rest) else 0
    odd_at = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    return {"low": low, "width": width, "n": len(ids), "packed": _squeezed(rest, width),
            "odd_at": odd_at.astype("<u4").tobytes(), "odd": rest[odd_at].astype("<u4").tobytes()}


def unpack(block: dict) -> np.ndarray:
    """The ids of a block."""
    rest = _spread(block["packed"], block["width"], block["n"])
    rest[np.frombuffer(block["odd_at"], "<u4")] = np.frombuffer(block["odd"], "<u4")
    return rest + np.uint32(block["low"])


def _encoder(given: dict) -> ChunkedEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    library = Tokenizer.from_str(given["spec"])
    special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
    n_bytes = np.zeros(library.get_vocab_size(), np.int64)
    for token, i in library.get_vocab(with_added_tokens=False).items():
        n_bytes[i] = len(token)  # a letter stands for each byte

    def encode(texts: list[str]) -> list[bytes]:
        """Ids of each text. Words, each after a space, are encoded as one text, which takes less time, and told apart by their bytes."""
        if len(texts) > 1:
            joined = "".join(texts)
            ids = np.array(library.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            ends, data = np.cumsum(n_bytes[ids]), np.frombuffer(joined.encode(), np.uint8)
            begins = np.flatnonzero(data == ord(" "))
            cuts = np.searchsorted(ends, begins, "right")
            if len(begins) == len(texts) and ends[-1] == len(data) and begins[0] == 0 and (ends[cuts[1:] - 1] == begins[1:]).all():
                of_all, places = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
                return [of_all[a:b] for a, b in zip(places, places[1:])]
        return [array("I", e.ids).tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]

    return ChunkedEncoder(encode, special)


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Writes the ids of every text, and `end_id` after each, below `path` in ascending doc_id order, null first.

    Texts are put in order before they are encoded, so ids are written once and never shuffled.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast({"spec": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(shared, _encoder)
        held: list[np.ndarray] = []
        doc_ids: list[int] = []
        first = size = 0
        part = None

        def block() -> pa.RecordBatch:
            row = {"part": part, "first": first, **pack(np.concatenate(held)), "doc_ids": doc_ids, "sizes": [len(i) for i in held]}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for some in slices(batch):
                for part, doc_id, text in zip(*(column.to_pylist() for column in some.columns)):
                    held.append(np.append(encoder.encode(text or ""), np.uint32(end_id)))
                    doc_ids.append(doc_id)
                    size += len(held[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        first, size, held, doc_ids = first + size, 0, [], []
        if held:
            yield block()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    ordered.mapInArrow(run, _BLOCK).write.parquet(f"{path}/blocks")
    sizes = documents.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n").alias("n"))
    # One row for each part, so one task can order them.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's ids, and how many ids the files hold before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row).tobytes()
                ends = np.cumsum(np.asarray(row["sizes"], np.int64))
                starts = ends - row["sizes"]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["before"], pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/index"), "part")
    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_digests(documents: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the token files it is written to.

    A null text counts as empty. Rows without a doc_id come first; repeated ones follow
    each other in the order of their texts. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_folder(spark, "token-files")
    write_token_files(documents, tokenizer, end_id, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("cast(length(ids) / 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


ship_by_value(__name__)
