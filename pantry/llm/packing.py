"""Pack tokenised documents into as few sequences of fixed length as possible.

Each document becomes its token ids and a closing id. Only documents longer than
a sequence are cut. The pieces are dealt at random into groups of bounded size,
and each group is packed best-fit decreasing: longest piece first, each into the
fullest sequence that still holds it. A lower bound from dual feasible functions
certifies how many sequences a group needs at least. A group's emptiest sequence,
and more of them where the count is above the bound, give their pieces back; these
are dealt anew into fewer groups and packed again, until one group holds them all.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.llm.batches import pieces
from pantry.llm.tokens import load_tokenizer
from pantry.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
# Tokens packed by one task, so that its memory doesn't follow the corpus.
GROUP_TOKENS = 8_000_000
# Sequences given back for each one above the bound.
RELEASED = 8


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """No packing of `lengths` into sequences of `size` can use fewer sequences than this.

    For every threshold t up to half a sequence, pieces longer than size - t count
    as a full sequence, pieces shorter than t as nothing, and others as they are.
    """
    count = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    tokens = np.concatenate([[0], np.cumsum(count * np.arange(size + 1))])
    number = np.concatenate([[0], np.cumsum(count)])
    t = np.arange(0, size // 2 + 1)
    needed = size * (number[-1] - number[size - t + 1]) + tokens[size - t + 1] - tokens[t]
    return int(-(-needed.max() // size))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of every piece, packed best-fit decreasing, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(size + 1)]
    spaces, used = 0, 0  # bit k of `spaces` is set while some sequence has k tokens of space
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = spaces >> n
        if fitting:
            space = n + (fitting & -fitting).bit_length() - 1
            target = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, target, used = size, used, used + 1
        sequence[i], offset[i] = target, size - space
        if space > n:
            if not by_space[space - n]:
                spaces |= 1 << (space - n)
            by_space[space - n].append(target)
    return sequence, offset, used


def tokenize_pieces(documents: DataFrame, tokenizer: str, size: int, with_ids: bool) -> DataFrame:
    """Rows doc_id, piece, start, length, ids_crc32 and on request ids, for every piece of every document."""
    id_type = documents.schema["doc_id"].dataType
    schema = (T.StructType().add("doc_id", id_type).add("piece", T.IntegerType()).add("start", T.LongType())
              .add("length", T.LongType()).add("ids_crc32", T.LongType()))
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_tokenizer(tokenizer)
        for batch in batches:
            for part in pieces(batch, "text"):
                row, piece, start, length, crc, ids = [], [], [], [], [], []
                for i, text in enumerate(part.column("text")):
                    found = memoryview(words.encode(text.as_py()) + b"\0\0\0\0")
                    for k, at in enumerate(range(0, len(found), 4 * size)):
                        own = found[at:at + 4 * size]
                        for column, value in zip((row, piece, start, length, crc), (i, k, at // 4, len(own) // 4, zlib.crc32(own))):
                            column.append(value)
                        if with_ids:
                            ids.append(np.frombuffer(own, np.int32))
                columns = [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                           *(pa.array(c, pa.int64()) for c in (start, length, crc))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _packer(size: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that packs one group; all its sequences count as placed in the last turn."""

    def pack(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        sequence, offset, used = best_fit(lengths, size)
        back = np.zeros(used, bool)
        if not last:
            fill = np.bincount(sequence, lengths, used)
            gap = used - lower_bound(lengths, size)
            back[np.argsort(fill, kind="stable")[:min(1 + RELEASED * gap, (used + 1) // 2)]] = True
        number = (turn << 56) + (group.column("group")[0].as_py() << 32) + sequence
        return (group.drop_columns(["group"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offset)).append_column("placed", pa.array(~back[sequence])))

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and on request the ids.

    Null and empty texts are a piece of one closing id. Rows that repeat a doc_id are packed one by one.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    cut = (tokenize_pieces(documents, tokenizer, size, with_ids)
           .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    columns = [c for c in cut.columns if c != "row"]
    whole = cut.where(F.col("length") == size).select(
        *columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    packed, loose, turn = [whole], cut.where(F.col("length") < size), 0
    while True:
        tokens = loose.agg(F.sum("length")).first()[0]
        if not tokens:
            break
        groups = -(-tokens // GROUP_TOKENS)
        schema = T.StructType([*cut.schema.fields]).add("sequence_id", T.LongType()).add("offset", T.LongType()).add("placed", T.BooleanType())

        done = (loose.withColumn("group", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)))
                .groupBy("group").applyInArrow(_packer(size, turn, groups == 1), schema).checkpoint())
        packed.append(done.where("placed").select(*columns, "sequence_id", "offset"))
        if groups == 1:
            break
        loose, turn = done.where("not placed").select(*cut.columns), turn + 1
    return reduce(DataFrame.union, packed)
