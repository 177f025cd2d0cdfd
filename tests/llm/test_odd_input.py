"""Rows that are rare in ordinary corpora: ids next to missing ones, endless white space, few different URLs."""

import random

import numpy as np
from tokenizers import Tokenizer

from needledrop.llm import packing, recurrent, urls

BIG = 1152921504606846977


def test_large_ids_next_to_missing_ones_and_endless_white_space(spark):
    texts = ["a" + " " * 1_000_000 + "b", "one two", None]
    rows = list(zip([BIG, BIG + 1, None], texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    pieces = packing.pack_documents(docs, packing.vocabulary_file()).collect()
    slow = Tokenizer.from_file(packing.vocabulary_file().replace(".tiktoken", ".json"))
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*slow.encode(text or "", add_special_tokens=False).ids, packing.END]


def test_common_words_are_whole_bands_of_counts(spark, monkeypatch):
    monkeypatch.setattr(recurrent, "COMMON_WORDS", 3)
    rows = [(i, bytes([97 + i]), n) for i, n in enumerate([5, 1, 900, 1, 5])]
    counts = spark.createDataFrame(rows, "hash bigint, word binary, n bigint")
    found = recurrent.common_words(counts)
    assert list(zip(map(bytes, found["word"]), found["n"])) == [(b"c", 900), (b"a", 5), (b"e", 5)]
    assert recurrent.common_words(counts.where("n = 7")).empty


def test_trees_learn_from_few_urls_that_repeat(spark):
    # URLs made up for the test.
    decided = ["https://a.com/x", "https://b.net/es/1"] * 3000
    pages = spark.createDataFrame(list(enumerate([*decided, "https://c.org/y", None])), "page_id bigint, url string")
    found = urls.judge_urls(pages, most=100).groupBy("rule", "verdict").count().collect()
    assert {(r.rule, r.verdict): r["count"] for r in found if r.rule} == {("com/", "allow"): 3000, ("net/es/", "block"): 3000}
    assert sum(r["count"] for r in found if not r.rule) == 2


def test_trees_tell_urls_that_they_have_not_seen(spark):
    """Made-up URLs: blocked sites have long paths full of digits."""
    rng = random.Random(3)

    def url(host, bad):
        path = "".join(rng.choices("0123456789", k=30)) + "?id=1&x=2" if bad else rng.choice(["about", "news", "team"]) + "/" + rng.choice("abcdef")
        return f"https://{host}/{path}"

    rows = [(i, url(f"s{i}.com" if i % 2 else f"s{i}.org", i % 2 == 0)) for i in range(400)]
    rows += [(1000 + i, url(f"t{i}.io", i % 2 == 0)) for i in range(100)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), {"com/": "allow", "org/": "block"})
    right = [r.verdict == ("allow" if r.page_id % 2 else "block") for r in judged.where("page_id >= 1000").collect()]
    assert len(right) == 100 and sum(right) >= 90
