import random

from needledrop.llm import quotations

MESSAGES = "message_id bigint, text string"


def test_first_messages_match_a_walk(spark):
    rng = random.Random(5)
    parents = {i: rng.randrange(i) for i in range(1, 300) if rng.random() < 0.9}
    # A long chain and a message with many replies.
    parents |= {i: i - 1 for i in range(1001, 1100)} | {i: 2000 for i in range(2001, 2200)}

    def walk(i):
        return walk(parents[i]) if i in parents else i

    links = spark.createDataFrame(list(parents.items()), "message_id bigint, parent_id bigint")
    found = {r.message_id: (r.parent_id, r.first_id) for r in quotations.first_messages(links).collect()}
    assert found == {i: (p, walk(i)) for i, p in parents.items()}


def quote(text, levels):
    """The text as a reply quotes it that leaves out all but its first levels."""
    return "\n".join("> " + line for line in text.split("\n") if line.count("> ") < levels)


def test_replies_find_the_latest_message_that_they_quote(spark):
    """Made-up mail in random threads, some of it repeated word for word, against a search of all earlier messages."""
    rng = random.Random(6)
    texts, expected = [], {}
    for i in range(150):
        own = rng.choice(["Thanks a lot.", f"Note {i}. It has {rng.randrange(9)} parts.", f"Why is {i}\nso odd?"])
        if i and rng.random() < 0.7:
            quoted = quote(texts[rng.randrange(i)], rng.choice([1, 2, 3]))
            expected[i] = max(k for k in range(i) if quoted in [quote(texts[k], levels) for levels in range(1, 9)])
            own = quoted + "\n" + own
        texts.append(own)
    rows = spark.createDataFrame([(i + (1 << 60), t) for i, t in enumerate(texts)], MESSAGES)
    assert {r.message_id - (1 << 60): r.parent_id - (1 << 60) for r in quotations.link_quotations(rows).collect()} == expected


def test_no_messages_and_odd_rows(spark):
    assert quotations.build_conversations(spark.createDataFrame([], MESSAGES)).count() == 0
    # Messages made up for the test: an outlying id, a repeated row, one that quotes itself, missing ids.
    rows = [(1, "Hello there."), (1, "Hello there."), (1 << 61, "> Hello there.\nHi."), (7, "> Never written.\nWhat?"), (None, "> Hello there."), (9, None)]
    found = quotations.build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted((r.conversation_id or 0, r.message_id or 0, r.parent_id or 0, r.text) for r in found) == [
        (0, 0, 0, ""), (1, 1, 0, "Hello there."), (1, 1, 0, "Hello there."), (1, 1 << 61, 1, "Hi."), (7, 7, 0, "What?"), (9, 9, 0, "")]
