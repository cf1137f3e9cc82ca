"""Token ids as binary shards, stored in the order of training.

Documents are encoded, closed with an end mark and laid end to end in the order
of a hash, however the input is split; sequences are stretches of fixed length
of that stream. A keyed Feistel permutation with
cycle-walking maps each sequence to its slot in the training order, so the order
is random, complete and known for any slot without a stored table. Shards hold
consecutive slots at a fixed stride: reading is sequential, and slot ``s`` is
found by arithmetic alone when a run resumes.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.store import saved, shared_folder
from panelcast.llm.words import mixed

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_CACHED = 400_000
_SHARDS_PER_TASK = 64
# Token ids outweigh the compressed texts they come from, so they are stored and shuffled tightly packed.
_TIGHT = {"compression": "zstd", "parquet.compression.codec.zstd.level": 9, "parquet.page.size": 8 << 20}


class Encoder:
    """Byte-pair encoding that remembers the tokens of words it has seen.

    The split pattern never joins a word with the single space before the
    next one, so a text can be encoded word by word.
    """

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.coding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})
        self.end = np.array([max(table.values()) + 1], "<u2").tobytes()
        if max(table.values()) >= 65_535:
            raise ValueError("token ids must fit in two bytes")
        self.seen: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self.coding.encode_ordinary(text), "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 16-bit numbers."""
        first, *words = text.split(" ")
        if not first or "" in words:
            return self._plain(text)
        if len(self.seen) > _MOST_CACHED:
            self.seen.clear()
        seen = self.seen
        for word in words:
            if word not in seen:
                seen[word] = self._plain(" " + word)
        return self._plain(first) + b"".join([seen[word] for word in words])


@functools.lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def training_slots(sequence: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slots of the given sequences under a permutation of ``range(count)``.

    Four Feistel rounds permute the next power of four; values that fall
    outside are sent through again until they land inside.
    """
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mixed(np.arange(1, 5, dtype=np.uint64) + np.uint64(key % 2**63))

    def shuffled(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        return (left << shift) | right

    slot = shuffled(sequence.astype(np.uint64))
    while (outside := slot >= np.uint64(count)).any():
        slot[outside] = shuffled(slot[outside])
    return slot.astype(np.int64)


def _encode(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = _encoder(ranks), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                tokens = [encoder.encode(t.as_py() or "") + encoder.end for t in rows.column("text")]
                sizes = np.array([len(t) // 2 for t in tokens], np.int64)
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                columns = [rows.column("doc_id"), pa.array([part] * len(tokens)), pa.array(starts), pa.array(sizes), pa.array(tokens, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "part", "start", "size", "tokens"])

    return run


def _cut(length: int, count: int, key: int):
    """Cut each document's tokens where sequences end and compress the pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # this process may have encoded texts before
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            start = (batch.column("before").to_numpy() + batch.column("start").to_numpy()).astype(np.int64)
            end = start + batch.column("size").to_numpy()
            pieces = (end - 1) // length - start // length + 1
            row = np.repeat(np.arange(len(start)), pieces)
            sequence = start[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            low, high = np.maximum(start[row], sequence * length), np.minimum(end[row], (sequence + 1) * length)
            tokens = [t.as_buffer() for t in batch.column("tokens")]
            cut = [pack(tokens[r][2 * a: 2 * b]) for r, a, b in zip(row, low - start[row], high - start[row])]
            slot = training_slots(sequence, count, key)
            yield pa.record_batch(
                {
                    "slot": pa.array(slot),
                    "position": pa.array(low - sequence * length),
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "first_token": pa.array(low - start[row]),
                    "tokens": pa.array(cut, pa.binary()),
                }
            )

    return run


def _local(folder: str) -> str:
    return re.sub(r"^file:/+", "/", folder)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _write(folder: str, length: int, per_shard: int):
    """Write the sorted pieces of whole shards; a repeated task writes the same
    bytes again and replaces the file in one step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()
        system, root = pa.fs.FileSystem.from_uri(folder)
        current, sink, draft = None, None, ""
        unpack = zstandard.ZstdDecompressor().decompress

        def close() -> None:
            if sink is not None:
                if sink.tell() % (2 * length):  # only the stream's last sequence can be short
                    sink.write(b"\xff" * (2 * length - sink.tell() % (2 * length)))
                sink.close()
                system.move(draft, f"{root}/{_shard_name(current)}")

        for batch in batches:
            slots, positions = batch.column("slot").to_numpy(), batch.column("position").to_numpy()
            shards = slots // per_shard
            offsets, sizes = [], []
            for shard, slot, position, packed in zip(shards, slots, positions, batch.column("tokens")):
                tokens = unpack(packed.as_buffer())
                if shard != current:
                    close()
                    current, first, draft = shard, slot, f"{root}/_{uuid.uuid4().hex}"
                    sink = system.open_output_stream(draft)
                offset = 2 * (int(slot - first) * length + int(position))
                if offset > sink.tell():  # behind the stream's last, short sequence
                    sink.write(b"\xff" * (offset - sink.tell()))
                sink.write(tokens)
                offsets.append(offset)
                sizes.append(len(tokens) // 2)
            kept = batch.select(["doc_id", "first_token", "slot", "position"])
            found = [pa.array(v, pa.int64()) for v in (shards, offsets, sizes)]
            yield pa.record_batch([*kept.columns, *found], [*kept.schema.names, "shard", "byte_offset", "n_tokens"])
        close()

    return run


def write_token_shards(
    docs: DataFrame, folder: str, ranks_path: str, length: int = 1024, per_shard: int = 4096, key: int = 20240229
) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write all tokens to ``folder``.

    ``ranks_path`` is a byte-pair rank file of fewer than 65,535 tokens, read
    on the driver. ``folder`` must be reachable by all executors as a local or
    ``hdfs://``, ``s3://`` or ``gs://`` path. Shard ``n`` holds the slots from ``n *
    per_shard`` on, each of ``length`` two-byte ids; the end mark is the first
    id after the ranks, and 65,535 fills up the stream's last sequence.

    Returns where every stretch of tokens is: ``doc_id``, ``first_token`` (in
    the document), ``slot``, ``position`` (in the slot), ``shard``,
    ``byte_offset`` and ``n_tokens``. Null and empty texts consist of their end
    mark. Repeated rows are all written; other columns are ignored. The same
    rows always give the same shards.
    """
    folder = _local(folder)
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.xxhash64("doc_id", "text")
    part = F.shiftright(F.shiftrightunsigned(place, 33) * parts, 31).cast("int")  # in the order of unsigned hashes
    rows = rows.repartitionById(parts, part).sortWithinPartitions(F.shiftrightunsigned(place, 1), place, "doc_id")
    tokens = saved(rows.mapInArrow(_encode(ranks), "doc_id long, part long, start long, size long, tokens binary"), "tokens", **_TIGHT)
    sizes = tokens.groupBy("part").agg(F.sum("size").alias("size"))  # one row per task that encoded
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = saved(sizes.select("part", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")), "token-parts")
    count = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // length))
    shards = -(-count // per_shard)
    system, root = pa.fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    pieces = tokens.join(F.broadcast(sizes.select("part", "before")), "part").mapInArrow(
        _cut(length, count, key),
        "slot long, position long, doc_id long, first_token long, tokens binary",
    )
    tasks = max(min(shards, parts), -(-shards // _SHARDS_PER_TASK))
    task = F.expr(f"cast(slot div {per_shard} * {tasks} div {shards} as int)")
    placed = pieces.repartitionById(tasks, task).sortWithinPartitions("slot", "position")
    schema = "doc_id long, first_token long, slot long, position long, shard long, byte_offset long, n_tokens long"
    return saved(placed.mapInArrow(_write(folder, length, per_shard), schema), "token-places")


def read_slots(folder: str, first: int, count: int, length: int = 1024, per_shard: int = 4096) -> Iterator[np.ndarray]:
    """Token ids of ``count`` slots from slot ``first`` on, in training order."""
    system, root = pa.fs.FileSystem.from_uri(_local(folder))
    for slot in range(first, first + count):
        if slot == first or slot % per_shard == 0:
            source = system.open_input_file(f"{root}/{_shard_name(slot // per_shard)}")
            source.seek(slot % per_shard * length * 2)
        yield np.frombuffer(source.read(length * 2), "<u2")


def training_order_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token shards of all documents in a new shared folder, and where each
    document's tokens are. ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), shared_folder(spark, "token-shards"), ranks)
