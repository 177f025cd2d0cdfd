"""Collocations against a count of every phrase, text by text."""

import random
import re
from collections import Counter

from needledrop.llm.collocations import collocations


def expected(rows, least, absorbed, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang or "und"] += len(words)
            for m in (1, 2, 3):
                counts.update((lang or "und", *words[i : i + m]) for i in range(len(words) - m + 1))
    found = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    result = []
    for lang in {k[0] for k in found}:
        ranked = []
        for (own, *words), a in found.items():
            if own != lang:
                continue
            around = [b for (other, *long), b in found.items() if other == lang and len(long) > len(words)
                      and any(long[i : i + len(words)] == words for i in range(len(long)))]
            if any(100 * b >= absorbed * a for b in around):
                continue
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(words).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def test_every_phrase_is_counted(spark):
    rng = random.Random(3)
    words = ["New", "york", "City", "of", "the", "é", "Éa", "𝄞", "￮", "red", "green", "blue"]
    rows = [
        (rng.choice(["en", "de", None, "und"]),
         "".join(rng.choice(["new York city", *words]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "\xa0", "-"]) for _ in range(60)))
        for _ in range(80)
    ]
    rows += [("en", None), ("en", ""), ("en", " ,. "), ("fr", "seldom said"), *rows[:5], ("en", "a b " * 3000)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "lang string, text string, phrase string")
    for top in (2000, 4):
        found = collocations(docs, least=5, per_lang=top).collect()
        assert sorted(map(tuple, found)) == expected(rows, 5, 50, top)
    assert {r.lang for r in found} == {"en", "de", "und"}


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
