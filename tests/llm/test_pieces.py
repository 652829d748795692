"""Ids against the library's own, and exact round trips."""

import os
import random

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as messages

from frothguard.llm import pieces
from frothguard.llm.pieces import PieceModel, decode_pieces, encode_pieces

TEXTS = ["", "a", " ", "Hello  world", "ünï ▁ code\n\t日本 😀\x00", "x" * 5000, "the " * 3000, "   lead and trail   ", "ab" * 700 + " é"]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library():
    ours, theirs = PieceModel(model_path()), sentencepiece.SentencePieceProcessor(model_file=model_path())
    rng = random.Random(9)
    parts = ["th", "e", "ing", " ", "  ", "Ein", "schl", "q", "o", "u", "\n", "é", "日", "<s>", "42"]
    texts = ["".join(rng.choice(parts) for _ in range(200)) for _ in range(300)]
    for text in texts + ["x" * 3000, "thing" * 400, *(t for t in TEXTS if "▁" not in t)]:
        got = np.frombuffer(ours.encode(text), "<i4")
        assert got.tolist() == theirs.encode(text), text
        assert ours.decode(got) == text


def test_unigram_ids_equal_the_library(tmp_path):
    """The given pieces with made-up scores; these are exact in the library's short numbers, so sums are too."""
    with open(model_path(), "rb") as file:
        settings = messages.ModelProto.FromString(file.read())
    settings.trainer_spec.model_type = 1
    for rank, piece in enumerate(settings.pieces):
        piece.score = -(8 + rank % 977 / 128)
    path = tmp_path / "unigram.model"
    path.write_bytes(settings.SerializeToString())
    ours, theirs = PieceModel(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    rng = random.Random(3)
    parts = ["th", "e", "ing", " ", "   ", "Ein", "schl", "q", "o", "u", "\n", "é", "日", "\x00", "42"]
    texts = ["".join(rng.choice(parts) for _ in range(200)) for _ in range(200)]
    solid = ["".join(rng.choice("thinger") for _ in range(3000)) for _ in range(3)]
    for text in texts + solid + [t for t in TEXTS if "▁" not in t]:
        got = np.frombuffer(ours.encode(text), "<i4")
        assert got.tolist() == theirs.encode(text), text
        assert ours.decode(got) == text


def test_search_keeps_a_short_window(monkeypatch):
    model, held = PieceModel(model_path()), []
    shared = pieces.shared_boundary
    monkeypatch.setattr(pieces, "shared_boundary", lambda starts, longest: held.append(len(starts)) or shared(starts, longest))
    rng = random.Random(5)
    for text in ("".join(rng.choice("thinger") for _ in range(200_000)), "x" * 200_000):
        held.clear()
        assert model.decode(np.frombuffer(model.encode(text), "<i4")) == text
        assert len(held) > 1000 and max(held) < 40 * model.longest


def test_round_trip_and_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = encode_pieces(table, model_path())
    got = {r.doc_id: r for r in decode_pieces(coded, model_path(), text="back").collect()}
    assert all(got[i].back == t for i, t in enumerate(TEXTS))
    assert got[None].ids is None and got[None].back is None and got[0].ids == []
    assert encode_pieces(table.limit(0), model_path()).count() == 0
