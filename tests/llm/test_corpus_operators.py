"""Corpus operators against brute force, on small tables with nulls, repeated rows and odd texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from needledrop.llm import decontaminate, licences, packing, quality, quotations, recurrent, simhash, toxicity, urls, warc
from needledrop.llm.common import alnum_words, space_words
from needledrop.session import scratch_path

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["the", "of", "é", "ÄB"]
    found = [" ".join(rng.choices(words, k=rng.choice([1, 5, 60, 300]))) for _ in range(60)]
    found += [found[3], found[3] + " more", "", None, " \n\t ", "x" * 5000, "a b " * 400, "line one\nline one\nline",
              "The mark <|endoftext|> ends a text."]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, random.Random(i).choice(["en", None]), "s", len(t or ""), "own") for i, t in enumerate(texts())]
    # A repeated row, a repeated key and a missing one.
    rows += [rows[5], (6, "another text under the same key", "en", "s", 31, "own"), (None, "no key", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_text_statistics(docs, no_docs):
    def expected(text):
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))

    judged = quality.judge_quality(docs, ["doc_id", "text"]).collect()
    assert len(judged) == docs.count()
    for r in judged:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality.drop_low_quality(no_docs).count() == 0
    assert quality.drop_low_quality(docs).columns == docs.columns


def test_outlier_is_rejected_and_ordinary_texts_stay(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(90)), "en", "s") for i in range(300)]
    rows.append((300, " ".join(w + "$$$%%%" for w in rows[0][1].split()), "en", "s"))
    kept = {r.doc_id for r in quality.drop_low_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert kept == set(range(300))


def test_moderate_junk_is_rejected(spark):
    # Texts made up for the test: one cut up by bars (a tenth of its characters), one with 45% repeated words.
    rng = random.Random(9)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)]

    rows = [(i, " ".join(words(90)), "en", "s") for i in range(300)]
    barred, phrase = words(200), words(90)
    rows.append((300, " ".join(w + "|" * (i % 5 < 3) for i, w in enumerate(barred)), "en", "s"))
    rows.append((301, " ".join([*phrase, *words(220), *phrase]), "en", "s"))
    kept = {r.doc_id for r in quality.drop_low_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert kept == set(range(300))


def test_near_duplicate_groups(docs, no_docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = sorted({r.print for r in rows})
    group = {p: p for p in prints}

    def root(p):
        return p if group[p] == p else root(group[p])

    for p in prints:
        for q in prints:
            if ((p ^ q) & (2**64 - 1)).bit_count() <= 4:
                group[root(p)] = root(q)
    least = {}
    for r in rows:
        if r.doc_id is not None:
            least[root(r.print)] = min(r.doc_id, least.get(root(r.print), r.doc_id))
    assert all(r.component_id == least.get(root(r.print)) for r in rows)
    assert simhash.drop_near_duplicates(no_docs).count() == 0
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted({*least.values(), None}, key=str)


def test_anchors_meet_for_every_pattern_of_four_bits():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 2**63, 400, dtype=np.uint64)
    two = one.copy()
    for i in range(len(two)):
        for bit in rng.choice(64, 4, replace=False):
            two[i] ^= np.uint64(1) << np.uint64(bit)
    homes, visits = simhash.anchors(one), simhash.anchors(two)
    place = {p: i for i, p in enumerate(one.view(np.int64).tolist())}
    other = {p: i for i, p in enumerate(two.view(np.int64).tolist())}
    at_home = {(place[p], a) for p, a in zip(homes["print"][homes.home].tolist(), homes.anchor[homes.home].tolist())}
    visiting = {(other[p], a) for p, a in zip(visits["print"].tolist(), visits.anchor.tolist())}
    assert {i for i, _ in at_home & visiting} == set(range(400))


def test_anchors_are_never_broadcast(spark):
    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "print bigint")
    linked = simhash.linked_prints(prints)
    assert sorted(map(tuple, linked.collect())) == [(1, 3), (1, 1 << 40), (3, 1 << 40)]
    assert "Broadcast" not in linked._jdf.queryExecution().executedPlan().toString()


def test_documents_are_never_broadcast_for_their_groups(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "v w x y z"), (None, None)], "doc_id bigint, text string")
    kept = simhash.drop_near_duplicates(docs)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    # The links' own components join on nodes, of which there are few.
    joins = [line for line in plan.splitlines() if "Join " in line and "[node#" not in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]


def test_benchmark_phrases_in_several_blocks(spark, docs, no_docs, monkeypatch):
    sources = texts()
    items = [(1, " ".join(sources[2].split()[:12])), (2, "w1 the"), (3, sources[9]), (3, "w2"), (4, ""), (None, "w3"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    phrases = {}
    for item, text in items:
        words = alnum_words(text)
        for i in range(max(1, len(words) - 9) if words and item else 0):
            phrases.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    blocks = list(decontaminate.phrase_blocks(benchmark, most=2))
    assert len(blocks) > 1
    monkeypatch.setattr(decontaminate, "phrase_blocks", lambda _: blocks)
    for r in decontaminate.find_benchmark_words(docs, benchmark, "found").collect():
        words, hit, names = alnum_words(r.text), set(), set()
        for phrase, held in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    names |= held
        spans = np.reshape(r.found.spans, (-1, 2)).astype(int)
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert r.found.items == sorted(names) and r.found.n_words == len(words)
    cut = decontaminate.remove_benchmark_text(docs, benchmark)
    assert cut.columns == docs.columns and cut.where("n_chars != length(text)").count() == 0
    assert decontaminate.remove_benchmark_text(no_docs, benchmark).count() == 0
    monkeypatch.undo()
    assert decontaminate.remove_benchmark_text(docs, benchmark.limit(0)).count() == docs.count()


def test_cut_spans():
    assert decontaminate.cut_spans("Keep, é this: not this! End.", np.array([3, 5])) == "Keep, é this: ! End."


def test_used_documents_leave_the_index_without_changing_other_scores():
    rng = np.random.default_rng(3)
    documents = [rng.integers(0, 50, rng.integers(1, 40)) for _ in range(30)]
    index = packing.ShardIndex(documents, rng.random(50))
    before, entries, used = [index.scores(d) for d in range(30)], len(index.owner), np.arange(30) % 3 == 0
    index.forget(used)
    assert len(index.owner) < entries
    for document, scores in enumerate(before):
        assert (index.scores(document) == np.where(used, 0, scores)).all()


def test_packing_round_trip(docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, packing.vocabulary_file(), window=64).toPandas()
    expected = sorted(tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect())
    # Rows that repeat a key are told apart by their text, so compare the ids that each key has in all.
    assert sum(pieces.length) == sum(map(len, expected))
    unique = {r.doc_id: r.text for r in docs.collect() if r.doc_id not in (5, 6, None)}
    for doc_id, text in unique.items():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 64
    assert packing.pack_documents(no_docs, packing.vocabulary_file()).count() == 0


def test_close_documents_meet_among_many_shards(spark):
    codec, rng = packing.encoding(packing.vocabulary_file()), random.Random(5)
    words = [w for i in range(20_000, 40_000) if (w := codec.decode([i]))[0] == " " and w[1:].isalpha() and w.isascii()]
    rows = []
    for pair in range(200):
        shared = rng.sample(words, 60)
        rows += [(2 * pair + i, "".join([*shared, *rng.sample(words, 15)])) for i in (0, 1)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), packing.vocabulary_file(), shard_rows=20)
    held = pieces.toPandas().groupby("doc_id")["sequence_id"].agg(set)
    assert sum(bool(held[2 * pair] & held[2 * pair + 1]) for pair in range(200)) > 120


def test_toxicity_reads_clauses(spark, docs, no_docs):
    # Sentences made up for the test.
    grammar, lexicon = toxicity.compose(toxicity.TRANSDUCERS), toxicity.Lexicon(set(), set())
    found = {
        text: toxicity.PATTERNS[int(toxicity.pattern_counts(text, lexicon, grammar).argmax())]
        for text in ("You are an idiot.", "you are not an idiot", "She said he is an idiot", "What trash")
    }
    assert list(found.values()) == [
        ("I", "targeted", "plain", "direct"), ("I", "targeted", "negated", "direct"),
        ("I", "targeted", "plain", "reported"), ("I", "open", "plain", "direct"),
    ]
    rng = random.Random(6)
    words = ["".join(rng.choices("klmnoprst", k=5)) for _ in range(400)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text[rng.randrange(40)] = "zzgrub" + rng.choice(["a", "el", "ist", "o", "um"])
        rows.append((" ".join(text), int(i % 4 == 0)))
    model = toxicity.train_toxicity(spark.createDataFrame(rows[:400], "text string, toxic int"))
    scored = spark.createDataFrame(rows[400:], "text string, toxic int").select("toxic", toxicity.toxicity_score("text", model).alias("s"))
    assert scored.where("(s >= 0.5) != (toxic = 1)").count() <= 2
    labels = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()
    assert toxicity.drop_toxic(no_docs, labels).count() == 0


def test_likelihoods(spark, docs, no_docs):
    import math
    from collections import Counter

    rows = recurrent.score_texts(docs, docs["doc_id"] % 3 != 0).collect()
    counts, total = Counter(), 0
    for r in docs.collect():
        if r.doc_id is None or r.doc_id % 3:
            counts.update([*space_words(r.text), b""])
    total = counts.total()
    expected = sorted(
        round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*space_words(r.text), b""]), 6)
        for r in docs.collect()
    )
    assert sorted(round(r.base_score, 6) for r in rows) == expected
    assert all(r.train_tokens == total and r.score < 0 and math.isfinite(r.score) for r in rows)
    assert recurrent.score_texts(no_docs, no_docs["doc_id"] > 0).count() == 0


def test_network_slopes_match_differences():
    draw = np.random.default_rng(3)
    network = recurrent.GatedNetwork.fresh(np.ones(recurrent.RARE + 1))
    network.w = {k: v.astype("f8") for k, v in network.w.items()}
    targets, words, starts, valid, _ = recurrent.lanes([draw.integers(0, recurrent.RARE + 1, n) for n in (5, 3, 7)])
    state = np.zeros((targets.shape[1], recurrent.HIDDEN))
    slopes, _ = network.slopes(words, starts, targets, valid, state)

    def likelihood():
        return network.log_chances(network.run(words, starts, state)[0][valid], targets[valid])[0].sum()

    for name, place in (("state", (2, 5)), ("state", (3, 40)), ("class", (1, 4))):
        kept = network.w[name][place]
        network.w[name][place] = kept + 1e-2
        up = likelihood()
        network.w[name][place] = kept - 1e-2
        down = likelihood()
        network.w[name][place] = kept
        assert slopes[name][place] == pytest.approx((up - down) / 2e-2, rel=0.02, abs=1e-3)


def test_chances_of_all_words_sum_to_one():
    network = recurrent.GatedNetwork.fresh(np.zeros(recurrent.RARE + 1))
    states = np.random.default_rng(4).uniform(-1, 1, (3, recurrent.HIDDEN)).astype("f4")
    every = np.arange(recurrent.RARE + 1)
    for state in states:
        found, _ = network.log_chances(np.tile(state, (len(every), 1)), every)
        assert np.exp(found.astype("f8")).sum() == pytest.approx(1, abs=1e-4)


def test_archive_round_trip(spark):
    tricky = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\nfoo é"
    pages = [(1, "u", "x" * 200), (2, "u", "x" * 200), (3, "a\r\nb", tricky * 3), (4, None, None), (5, "u", "ab"), (6, "u", "ab"),
             (7, "u", "é\r\n\r\n" * 60), (None, "u", "x" * 200)]
    path = scratch_path(spark, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2), path)
    found = {r.page_id: r for r in warc.resolve_revisits(warc.read_archive(spark, path)).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        raw, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page_id in (2, None) else ("response", None))


def test_url_rules(spark):
    rows = [(1, "http://A.Example.com/en/x?q=1"), (2, "http://www.example.com/en/x"), (3, "https://x.net/es/#a"), (4, "no url"),
            (5, None), (6, "http://notexample.org/en/"), (7, "http://b.com/"), (8, "http://b.com")]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string")).collect()}
    assert (found[1].host, found[1].path) == ("a.example.com", "/en/x")
    assert [found[i].rule for i in range(1, 9)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, "com/", None]
    assert [found[i].verdict for i in (1, 2, 3, 7)] == ["block", "allow", "block", "allow"]
    assert all(r.verdict in ("allow", "block") for r in found.values())
    empty = spark.createDataFrame([], "page_id bigint, url string")
    assert urls.judge_urls(empty).count() == 0


def test_licences(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore"), (2, "We discuss the licence of a work."), (3, None), (4, ""),
            (5, "This work is licensed under the GNU General Public\nLicense, version 3."), (6, "word " * 3000)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.dice) for r in found) == [(1, "MIT", 1.0), (5, "GPL-3.0", 1.0)]


def test_conversations_from_quotations(spark):
    # Messages made up for the test.
    rows = [(1, "Shall we meet on Monday? I have time."), (2, "> Shall we meet on\n> Monday?\nMonday is fine."),
            (3, ">> Shall we meet on Monday?\n> Monday is fine.\nGood, see you."), (4, "An unrelated note."), (5, None), (None, "> x")]
    found = {r.message_id: r for r in quotations.build_conversations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert [(found[i].conversation_id, found[i].parent_id) for i in range(1, 6)] == [(1, None), (1, 1), (1, 2), (4, None), (5, None)]
    assert found[3].text == "Good, see you." and len(found) == len(rows)


def test_reply_to_a_repeated_sentence_stays_in_its_conversation(spark):
    # Messages made up for the test.
    rows = [(1, "Is the bus late?"), (2, "> Is the bus late?\nThank you."), (3, "Where is the key?"),
            (4, "> Where is the key?\nThank you."), (5, "> Thank you.\nWelcome."), (6, ">> Is the bus late?\n> Thank you.\nNo problem.")]
    links = quotations.link_quotations(spark.createDataFrame(rows, "message_id bigint, text string")).collect()
    assert {r.message_id: r.parent_id for r in links} == {2: 1, 4: 3, 5: 4, 6: 2}
