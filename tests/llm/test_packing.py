"""Packed pieces put every document together again, and the limits hold."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from frothguard.llm.packing import Limits, Packer, default_vocabulary, pack_documents
from frothguard.llm.tokens import ByteTokenizer

ODD = [None, "", " ", "a", "it's  two\n\n lines \t of  text ", "no break   wide", "x" * 3000, "é ü\n", "end ", " <|endoftext|> ok", "a  <|endoftext|><|endoftext|>  b"]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_vocabulary_owner():
    rng = random.Random(3)
    parts = ["the", "Über", "can't", " ", "  ", "\n", "\t", "42", "!?", "naïve", "　", "a b"]
    texts = [t or "" for t in ODD] + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(30)) for _ in range(300)]
    ours, theirs = ByteTokenizer(default_vocabulary()), tokenizer()
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids, text


def test_pieces_restore_documents_without_padding(spark):
    rng = random.Random(8)
    texts = ODD + [" ".join(rng.choice(["alpha", "beta", "gamma,"]) for _ in range(rng.randrange(1, 2500))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no key", 2)], "doc_id long, text string, start int")
    pieces = pack_documents(rows.repartition(3), default_vocabulary()).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    theirs = tokenizer()
    for i, text in [*enumerate(texts), (None, "no key")]:
        own = sorted(documents[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == theirs.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        length = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert length <= 1024 and length & (length - 1) == 0
    assert pack_documents(rows.limit(0), default_vocabulary()).count() == 0


def test_all_limits_hold_for_whole_examples():
    rng = random.Random(4)
    limits = Limits(tokens=100, segments=4, loss_tokens=60, cut=False)
    packer, loss_of = Packer(limits, 0), {}
    for i in range(3000):
        size = rng.randrange(1, 90)
        loss_of[i] = min(60, rng.randrange(0, size + 1))
        packer.add(i, np.zeros(size, "<u4"), np.repeat([1, 0], [loss_of[i], size - loss_of[i]]))
    packer.finish()
    sequences = defaultdict(list)
    placed = packer.take()
    for key, start, length, *_, sequence, _ in placed:
        assert start == 0
        sequences[sequence].append((length, loss_of[key]))
    assert sorted(p[0] for p in placed) == list(range(3000))
    for own in sequences.values():
        assert len(own) <= 4 and sum(t for t, _ in own) <= 100 and sum(x for _, x in own) <= 60
    least = max(sum(p[2] for p in placed) / 100, sum(loss_of.values()) / 60)
    assert len(sequences) < 1.1 * least
    with pytest.raises(ValueError):
        packer.add(0, np.zeros(101, "<u4"), np.zeros(101, int))


def test_short_examples_fill_all_segments():
    packer = Packer(Limits(), 0)
    for i in range(2000):
        packer.add(i, np.zeros(1, "<u4"), np.ones(1, int))
    sizes = Counter(p[5] for p in packer.take())
    assert sizes and set(sizes.values()) == {256}


def test_prompts_leave_room_for_loss(spark):
    rows = spark.createDataFrame([(i, "a b c d e f g h i", 8) for i in range(100)], "doc_id long, text string, asked int").coalesce(1)
    limits = Limits(tokens=100, loss_tokens=20, cut=False)
    count = lambda **more: len({p.sequence_id for p in pack_documents(rows, default_vocabulary(), limits=limits, **more).collect()})
    assert (count(), count(prompt="asked")) == (50, 10)
