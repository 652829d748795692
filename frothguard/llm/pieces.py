"""SentencePiece ids of texts and back.

A text is searched from left to right. For each position the search keeps the last piece of the best
way to spell the text up to there, and a pointer to where that piece starts. Later pieces can only
start within the length of the longest piece, so as soon as all paths from there back meet in one
boundary, the ids before it are final and their part of the search is dropped.

What "best" means depends on the kind of the model file:

* a unigram model gives every piece a score, and the highest sum wins;
* a model of ranked merges has one way for every prefix: its last piece is the only one that the merges
  leave apart from the piece before it. So the search gives the ids that the merges give.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as messages

from frothguard.llm.storage import sliced

SPACE = "▁"
WORDS, WORDS_AND_BREAKS = re.compile(r" +[^ ]*"), re.compile(r"\n| *[^ \n]+| +")
UNIGRAM = 1
# Scores are summed as whole multiples of this, so a sum doesn't depend on where in a text it starts.
SCORE_STEP = 2.0**-20
UNKNOWN_PENALTY = 10.0
MOST_WORDS, MOST_PAIRS = 400_000, 1_000_000


def shared_boundary(starts: list[int], longest: int) -> int:
    """The last position through which the paths of all places where a later piece can start lead."""
    ends = set(range(max(len(starts) - longest, 0), len(starts)))
    while len(ends) > 1:
        last = max(ends)
        ends.remove(last)
        ends.add(starts[last])
    return ends.pop()


class PieceModel:
    """The pieces of a model file, and the search for the ids of a text. The model must have pieces for all bytes."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            settings = messages.ModelProto.FromString(file.read())
        # words bring their own spaces
        settings.normalizer_spec.add_dummy_prefix = False
        settings.normalizer_spec.remove_extra_whitespaces = False
        settings.normalizer_spec.precompiled_charsmap = b""
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=settings.SerializeToString())
        self.count = count = model.get_piece_size()
        plain = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = pieces = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        texts = {i: piece.encode() for i, piece in pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        spelled = [texts.get(i, b"") for i in range(count)]
        self.letters = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in spelled])
        self.places = np.cumsum(self.lengths) - self.lengths
        # no piece goes on after a word, so texts can be cut at the start of a run of spaces
        self.by_word = not any(" " in piece.lstrip(" ") for piece in pieces.values())
        self.segments = (WORDS if any("\n" in piece for piece in pieces.values()) else WORDS_AND_BREAKS).findall
        self.words: dict[str, bytes] = {}
        self.sizes = [len(pieces.get(i, "")) for i in range(count)]
        self.longest = max(self.sizes)
        self.unigram = settings.trainer_spec.model_type == UNIGRAM
        if self.unigram:
            self.worth = {i: round(model.get_score(i) / SCORE_STEP) for i in plain}
            self.unknown = min(self.worth.values()) - round(UNKNOWN_PENALTY / SCORE_STEP)
        self.pairs: dict[int, bool] = {}
        self.finder = ahocorasick.Automaton()
        for i, piece in pieces.items():
            # merges never make some pieces, as others take their letters first
            if self.unigram or model.encode(piece) == [i]:
                self.finder.add_word(piece, i)
        self.finder.make_automaton()

    @staticmethod
    @lru_cache(maxsize=2)
    def shared(path: str) -> PieceModel:
        """One model for all tasks that a worker process runs."""
        return PieceModel(path)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave two neighbouring pieces as they are."""
        if len(self.pairs) >= MOST_PAIRS:
            self.pairs.clear()
        apart = self.pairs[left * self.count + right] = self.model.encode(self.pieces[left] + self.pieces[right]) == [left, right]
        return apart

    def spell(self, text: str, base: int, until: int, starts: list[int], last: list[int]) -> array:
        """Ids of the path that leads from position ``base`` to ``base + until``."""
        found: list[int] = []
        while until:
            piece = last[until]
            if piece >= 0:
                found.append(piece)
            else:
                found.extend(self.bytes[b] for b in reversed(text[base + until - 1].encode()))
            until = starts[until]
        found.reverse()
        return array("i", found)

    def ids(self, text: str) -> bytes:
        """Ids of a part of a text. The sign that stands for a space in pieces is spelled in bytes.

        ``starts``, ``last`` and ``scores`` describe the positions from ``base`` on; all before it is final.
        A letter without a piece has the id -1 until it is spelled.
        """
        done, base, look = array("i"), 0, 4 * self.longest
        starts, last, scores = [0], [-1], [0]
        sizes, pair, count, unigram = self.sizes, self.pairs.get, self.count, self.unigram
        size = 1  # of the three lists
        settled = 0
        # pieces are found by where they end, the longest first
        for stop, piece in self.finder.iter(text):
            if stop < settled:
                continue
            end = stop + 1 - base
            if end >= size > look:
                final = shared_boundary(starts, self.longest)
                done.extend(self.spell(text, base, final, starts, last))
                base, end, size = base + final, end - final, size - final
                starts = [max(s - final, 0) for s in starts[final:]]
                del last[:final], scores[:final]
                look = max(4 * self.longest, 2 * size)
            start = end - sizes[piece]
            if unigram:
                while size <= end:
                    starts.append(size - 1)
                    last.append(-1)
                    scores.append(scores[-1] + self.unknown)
                    size += 1
                total = scores[start] + self.worth[piece]
                if total > scores[end] or (total == scores[end] and last[end] < 0):
                    starts[end], last[end], scores[end] = start, piece, total
                continue
            while size < end:
                starts.append(size - 1)
                last.append(-1)
                size += 1
            left = last[start]
            apart = left < 0 or pair(left * count + piece)
            if apart or (apart is None and self.stay_apart(left, piece)):
                starts.append(start)
                last.append(piece)
                size += 1
                settled = stop + 1
        for end in range(size, len(text) - base + 1):
            starts.append(end - 1)
            last.append(-1)
        return (done + self.spell(text, base, len(text) - base, starts, last)).tobytes()

    def word(self, segment: str) -> bytes:
        ids = self.ids(segment)
        if len(segment) < 64:
            if len(self.words) >= MOST_WORDS:
                self.words.clear()
            self.words[segment] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers, of the text after one more space."""
        if not text:
            return b""
        if not self.by_word:
            return self.ids(" " + text)
        known, word = self.words.get, self.word
        return b"".join([known(s) or word(s) for s in self.segments(" " + text)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; ids that stand for no text add nothing, broken characters become U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self.lengths))]
        lengths = self.lengths[ids]
        shift = self.places[ids] - (np.cumsum(lengths) - lengths)
        found = self.letters[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes()
        return found.decode(errors="replace").removeprefix(" ")


def convert(kept: list[str], source: str, target: str, model: str, encode: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel.shared(model)
        for batch in sliced(batches, source):
            if encode:
                coded = [None if t is None else np.frombuffer(pieces.encode(t), "<i4") for t in batch.column(source).to_pylist()]
                made = pa.array(coded, pa.list_(pa.int32()))
            else:
                texts = [pieces.decode(i.values.drop_null().to_numpy()) if i.is_valid else None for i in batch.column(source)]
                made = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {target: made})

    return run


def converted(rows: DataFrame, source: str, target: str, model: str, encode: bool) -> DataFrame:
    kept = [c for c in rows.columns if c != target]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept)
    return rows.mapInArrow(convert(kept, source, target, model, encode), f"{schema}, `{target}` {'array<int>' if encode else 'string'}")


def encode_pieces(documents: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``documents`` with the piece ids of each whole text.

    Ids are those that the model file stands for. Null texts have null ids and empty texts none. Characters
    without a piece are spelled in bytes, and so is a literal "▁", so decoding gives back every text. A column already named as ``ids`` is replaced.
    """
    return converted(documents, text, ids, model, True)


def decode_pieces(documents: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``documents`` with the text of each row's ids; null ids have a null text."""
    return converted(documents, ids, text, model, False)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they give back its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    coded = decode_pieces(encode_pieces(documents, model), model, text="restored")
    return coded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.col("text").eqNullSafe(F.col("restored")).alias("restored"))
