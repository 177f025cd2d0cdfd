"""Repeated passages against a comparison of every window with every earlier document."""

import random

import numpy as np
import pytest

from needledrop.llm import passages


def expected(rows, length):
    windows = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - length + 1):
            if doc_id is not None:
                key = tuple(words[i : i + length])
                windows[key] = min(doc_id, windows.get(key, doc_id))
    result = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - length + 1):
            if doc_id is not None and windows[tuple(words[i : i + length])] < doc_id:
                gone |= set(range(i, i + length))
        rest = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        result.append((doc_id, len(words), len(gone), rest))
    return sorted(result, key=str)


@pytest.mark.parametrize("shard_words, questions", [(passages.SHARD_WORDS, passages.QUESTIONS), (40, 3)])
def test_every_repeated_window_goes(spark, monkeypatch, shard_words, questions):
    monkeypatch.setattr(passages, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(passages, "QUESTIONS", questions)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "W1", "."]
    common = [rng.choices(words, k=k) for k in (20, 21, 35, 90)]
    rows = []
    for i in range(90):
        text = rng.choices(words, k=rng.choice([5, 40, 150]))
        for _ in range(rng.randrange(4)):
            at, part = rng.randrange(len(text)), rng.choice(common)
            text[at:at] = part[rng.randrange(3) :] if rng.random() < 0.5 else part
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text)))
    near = rows[3][1].split() * 2
    rows += [(100 + i, " ".join(near[:i] + ["changed"] + near[i + 1 :])) for i in range(0, len(near), 7)]
    # Copies, repeated rows and ids, odd texts.
    rows += [(200 + i, rows[5][1]) for i in range(5)] + [rows[7], (8, rows[9][1]), (None, rows[5][1]), (None, None), (210, None), (211, ""),
             (212, " \n"), (213, "a " * 3000), (214, "a " * 2000), (215, "one\xa0word " * 30)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, marks string")
    found = passages.remove_repeated_passages(docs, length=20)
    assert found.columns == ["doc_id", "text", "marks", "found"]
    assert sorted(((r.doc_id, *r.found) for r in found.collect()), key=str) == expected(rows, 20)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert passages.remove_repeated_passages(docs).count() == 0


def test_matches_cover_every_window():
    rng = random.Random(1)
    texts = [[b"%d" % rng.randrange(3) for _ in range(200)] for _ in range(6)]
    shard = passages.Shard(iter(texts[:3]))
    held = {tuple(t[i : i + 6]) for t in texts[:3] for i in range(195)}
    found = [np.zeros(200, bool) for _ in texts]
    for text, start, end in zip(*shard.matches(texts, 6)):
        assert end - start >= 6
        found[text][start : end - 5] = True
    for text, present in zip(texts, found):
        assert [tuple(text[i : i + 6]) in held for i in range(195)] == present[:195].tolist()
