"""Packing token sequences of examples into training sequences under several limits at once.

Each example weighs tokens, one segment and its loss-bearing tokens. An open sequence takes the
waiting example with the largest dot product of its weights and the room left, both as parts of the
limits, so an example that uses the most plentiful room goes first.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from frothguard.llm.storage import sliced
from frothguard.llm.tokens import ByteTokenizer

POOL = 128  # examples that wait in a task to be placed, at least
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """The most that one sequence holds. ``cut`` lets examples be split to fill sequences."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024
    cut: bool = True


class Packer:
    """Places examples in sequences; holds some waiting ones and one open sequence.

    More examples wait than a sequence has segments, so before the input ends a sequence is closed
    only when its tokens, segments or loss-bearing tokens are used up.

    With ``cut``, whole sequences are cut from long examples and the last one that fits nothing more
    takes a part of an example. What remains in the end is split at powers of two, lengths that
    need no padding.
    """

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits = limits
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.waiting: list[tuple] = []
        self.pool = max(POOL, 2 * limits.segments)
        self.weights = np.zeros((self.pool + 1, 3))
        self.next_sequence = first_sequence
        self.placed: list[tuple] = []

    def add(self, key: object, ids: np.ndarray, loss: np.ndarray) -> None:
        """``loss`` holds 1 for each id that bears loss."""
        start, step = 0, min(self.limits.tokens, self.limits.loss_tokens)
        if self.limits.cut:
            while len(ids) - start >= step:
                self.close([(key, ids, loss, start, step)])
                start += step
        if start == len(ids):
            return
        weight = (len(ids) - start, 1, int(loss[start:].sum()))
        if any(w > m for w, m in zip(weight, self.most, strict=True)):
            raise ValueError(f"an example of {weight[0]} tokens exceeds the limits and may not be cut")
        self.weights[len(self.waiting)] = weight
        self.waiting.append((key, ids, loss, start, len(ids) - start))
        if len(self.waiting) > self.pool:
            self.fill()

    def fill(self) -> None:
        room, parts = self.most.copy(), []
        while self.waiting and room[0] > 0 and room[1] > 0:
            weights = self.weights[: len(self.waiting)]
            score = (weights / self.most) @ (room / self.most)
            fits = (weights <= room).all(axis=1)
            if not fits.any():
                if self.limits.cut and min(room[0], room[2]) >= 1:
                    k = int(score.argmax())
                    key, ids, loss, start, length = self.waiting[k]
                    taken = int(min(room[0], length, np.searchsorted(np.cumsum(loss[start : start + length]), room[2], side="right")))
                    parts.append((key, ids, loss, start, taken))
                    self.waiting[k] = (key, ids, loss, start + taken, length - taken)
                    self.weights[k] = (length - taken, 1, loss[start + taken : start + length].sum())
                break
            k = int(np.where(fits, score, -1).argmax())
            parts.append(self.waiting[k])
            room -= weights[k]
            self.weights[k] = self.weights[len(self.waiting) - 1]
            self.waiting[k] = self.waiting[-1]
            self.waiting.pop()
        self.close(parts)

    def close(self, parts: list[tuple]) -> None:
        offset = 0
        for key, ids, _, start, length in parts:
            self.placed.append((key, start, length, ids[start : start + length].tobytes(), len(ids), self.next_sequence, offset))
            offset += length
        self.next_sequence += 1

    def finish(self) -> None:
        while self.waiting:
            total = self.weights[: len(self.waiting)].sum(axis=0)
            if self.limits.cut and total[0] < self.limits.tokens and (total <= self.most).all():
                self.split_rest()
            else:
                self.fill()

    def split_rest(self) -> None:
        parts, self.waiting = self.waiting, []
        left = sum(p[4] for p in parts)
        while left:
            size = room = 1 << (left.bit_length() - 1)
            now = []
            while room:
                key, ids, loss, start, length = parts.pop()
                taken = min(room, length)
                now.append((key, ids, loss, start, taken))
                if taken < length:
                    parts.append((key, ids, loss, start + taken, length - taken))
                room -= taken
            self.close(now)
            left -= size

    def take(self) -> list[tuple]:
        placed, self.placed = self.placed, []
        return placed


def pack_task(key: str, text: str, prompt: str | None, vocabulary: str, end_id: int, limits: Limits, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer.shared(vocabulary)
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], dtype="<u4").tobytes()
        names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def out() -> pa.RecordBatch:
            columns = list(zip(*packer.take(), strict=True)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

        for batch in sliced(batches, text):
            prompts = batch.column("_prompt").to_pylist() if prompt else [0] * batch.num_rows
            for name, value, silent in zip(batch.column(key).to_pylist(), batch.column(text).to_pylist(), prompts, strict=True):
                ids = np.frombuffer(tokenizer.encode(value or "") + end, dtype="<u4")
                loss = np.ones(len(ids), dtype=np.int64)
                loss[: max(0, silent or 0)] = 0
                packer.add(name, ids, loss)
            yield out()
        packer.finish()
        yield out()

    return run


def pack_documents(
    documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = 0, limits: Limits = Limits(),
    prompt: str | None = None,
) -> DataFrame:
    """One row per piece: its document, place there, ids (little-endian 32-bit), sequence and offset.

    A document's ids are those of its text and ``end_id``. All of them bear loss, but for as many at the start
    as the column ``prompt`` says, where one is named. Each id is in
    exactly one piece, and a sequence's pieces follow one another without a gap. Null and empty
    texts are the end id alone; repeated rows are packed as often as they occur; other columns are
    not read. Each task packs its own rows, so at most one sequence a task is short.
    """
    rows = documents.select(key, text, *([F.col(prompt).cast("long").alias("_prompt")] if prompt else []))
    field = rows.schema[key]
    task = pack_task(key, text, prompt, vocabulary, end_id, limits, to_arrow_type(field.dataType))
    return rows.mapInArrow(task, f"`{key}` {field.dataType.simpleString()}, {PIECES}")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens, with a checksum of each piece."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    pieces = pack_documents(documents, default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their ids as arrays' bytes, ready to be laid out as sequences."""
    return pack_documents(docs, default_vocabulary())
