"""Blocks of documents that ask shards of the corpus about keys.

Corpus-wide questions about small pieces of text (has this been seen before,
how often) need every piece to meet its likes. One row per piece would drown
the cluster. Here documents are stored in blocks; a block finds its own
distinct keys first, so that a piece that half the corpus shares is asked
about once per block, and sends them as packed arrays to the shards that own
the keys. The shards' answers come back in the order of the questions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

Arrays = dict[str, np.ndarray]
BLOCK = "block long, size long, rows binary, ends binary, text binary"
#: Stands for a null doc_id where documents are put in order.
LAST = (1 << 63) - 1


def squeeze(values: np.ndarray, level: int = 1) -> bytes:
    """An array as compressed bytes, led by its length.

    First bytes of all values come first, then all second ones and so on,
    which packs sorted and small numbers well.
    """
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(raw, asbytes=True)


def expand(packed: bytes, kind: str) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    raw = pa.decompress(packed[8:], size, codec="zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def pack_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def text_blocks(docs: DataFrame, size: int = 8_000_000, beside: tuple[Column, ...] = ()) -> DataFrame:
    """Stores the texts in blocks of about ``size`` bytes, each in order of doc_id, null last.

    ``rows`` holds each text's doc_id and the columns ``beside``, so that
    results need no join on ids, which can be null or repeated. Null texts
    are empty.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def made() -> pa.RecordBatch:
            held.sort()
            ends = np.cumsum([len(t) for *_, t, _ in held])
            rows = pa.Table.from_batches(others).combine_chunks().take([at for *_, at in held])
            row = {"block": number, "size": int(ends[-1]), "rows": pack_rows(rows), "ends": squeeze(ends.astype("<i8"))}
            return pa.RecordBatch.from_pylist([row | {"text": squeeze(np.frombuffer(b"".join(t for *_, t, _ in held), dtype=np.uint8), level=3)}])

        held: list[tuple[bool, int, bytes, int]] = []
        others: list[pa.RecordBatch] = []
        total = 0
        for batch in batches:
            rest, start = batch.select([n for n in batch.schema.names if n != "text"]), 0
            for at, (i, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True), 1):
                held.append((i is None, i or 0, text.as_py() or b"", len(held)))
                total += len(held[-1][2]) + 8
                if total >= size:
                    others.append(rest.slice(start, at - start))
                    yield made()
                    held, others, total, start, number = [], [], 0, at, number + 1
            others.append(rest.slice(start))
        if held:
            yield made()

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *beside).mapInArrow(pack, BLOCK))


def shard_count(blocks: DataFrame, size: int = 16_000_000) -> int:
    """So many shards that each serves about ``size`` bytes of text."""
    return (blocks.agg(F.sum("size")).first()[0] or 0) // size + 1


def ask(blocks: DataFrame, questions: Callable[[dict], Arrays], kinds: dict[str, str], shards: int) -> DataFrame:
    """Questions of all blocks by shard.

    ``questions`` gives for a block's row arrays of one length, typed as in
    ``kinds``; those of "key" decide the shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                arrays = questions(row)
                owner = (arrays["key"] % np.uint64(shards)).astype(np.int32)
                order = np.argsort(owner, kind="stable")
                found, first = np.unique(owner[order], return_index=True)
                rows = []
                for shard, part in zip(found.tolist(), np.split(order, first[1:]), strict=True) if len(order) else ():
                    rows.append({"shard": shard, "block": row["block"], **{k: squeeze(arrays[k][part].astype(t)) for k, t in kinds.items()}})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.int32()), ("block", pa.int64()), *((k, pa.binary()) for k in kinds)]))

    return blocks.mapInArrow(run, "shard int, block long, " + ", ".join(f"{k} binary" for k in kinds))


def answer(asked: DataFrame, answers: Callable[[Arrays], tuple[np.ndarray, list[int]]], kinds: dict[str, str]) -> DataFrame:
    """Each shard answers all its questions at once: columns shard, block, given and totals.

    ``answers`` gets the questions of all blocks, in order of the blocks. It gives
    one value for each, and totals over the shard, which come with the first
    of its rows.
    """

    def settle(group: pa.Table) -> pa.Table:
        order = np.argsort(group["block"].to_numpy())
        parts = {k: [expand(group[k][i].as_py(), t) for i in order.tolist()] for k, t in kinds.items()}
        sizes = [len(x) for x in parts["key"]]
        given, totals = answers({k: np.concatenate(v) for k, v in parts.items()})
        packed = [squeeze(x) for x in np.split(given, np.cumsum(sizes)[:-1])]
        return pa.table({"shard": group["shard"], "block": group["block"].take(order), "given": pa.array(packed, pa.binary()), "totals": pa.array([totals] + [None] * (len(sizes) - 1), pa.list_(pa.int64()))})

    return asked.groupBy("shard").applyInArrow(settle, "shard int, block long, given binary, totals array<long>")


def with_answers(blocks: DataFrame, answered: DataFrame, name: str) -> DataFrame:
    """The blocks with all answers to their questions, by shard, as column ``name``."""
    by_block = answered.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "given"))).alias(name))
    return blocks.join(by_block, "block", "left")


def in_order(answers: list[dict] | None, keys: np.ndarray, shards: int, kind: str) -> np.ndarray:
    """A block's answers in the order of its questions."""
    given = np.zeros(len(keys), dtype=kind)
    if answers:
        owner = (keys % np.uint64(shards)).astype(np.int32)
        given[np.argsort(owner, kind="stable")] = np.concatenate([expand(a["given"], kind) for a in answers])
    return given
