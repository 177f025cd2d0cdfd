import itertools
import random
import re

from needledrop.operators import graph, similarity


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("i", a)), find(("g", b))
        if ra != rb:
            parent[ra] = rb
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), set()).add(node)
    return {n[1]: min(m[1] for m in c if m[0] == "i") for c in comps.values() for n in c if n[0] == "i"}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"a{rng.randrange(40):02d}", f"r{rng.randrange(30)}") for _ in range(60)]
    edges += [("a99", "r_hub")] + [(f"a{i:02d}", "r_hub") for i in range(5)]  # a busy group
    df = spark.createDataFrame(edges, "artist_id string, review_url string")
    got = {r["artist_id"]: r["component_id"] for r in graph.collaboration_components(df).collect()}
    assert got == union_find(edges)


def test_identity_clusters_count_ids_and_names(spark):
    rows = [("x", "Name A"), ("y", "Name A"), ("y", "Name B"), ("z", "Name C")]
    df = spark.createDataFrame(rows, "artist_id string, name string")
    got = {r["artist_id"]: (r["cluster_id"], r["cluster_ids"], r["cluster_names"]) for r in graph.identity_clusters(df).collect()}
    assert got == {"x": ("x", 2, 2), "y": ("x", 2, 2), "z": ("z", 1, 1)}


def jaccard(a, b):
    def sh(t):
        w = re.findall(r"\S+", t.lower())
        return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}

    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y) if x and y else None


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(300)]
    base = " ".join(rng.choice(vocab) for _ in range(400))
    words = base.split()
    near = " ".join(words[:395] + ["x1", "x2", "x3", "x4", "x5"])  # a slightly edited repost
    far = " ".join(rng.choice(vocab) for _ in range(400))
    bodies = {"/a/": base, "/b/": near, "/c/": far, "/d/": base, "/e/": "too short text"}
    df = spark.createDataFrame(list(bodies.items()), "review_url string, body string")
    got = {(r["url_a"], r["url_b"]): r["similarity"] for r in similarity.near_duplicates(df).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(bodies), 2):
        j = jaccard(bodies[a], bodies[b])
        if j is not None and j >= 0.9:
            expected[(a, b)] = j
    assert set(expected) <= set(got)
    for pair, sim in got.items():
        true = jaccard(bodies[pair[0]], bodies[pair[1]])
        assert true >= 0.7 and abs(sim - true) <= 0.05


def test_no_similar_pair_is_missed(spark):
    """Sets with every degree of overlap, some of them over common shingles, against a comparison of all pairs."""
    rng = random.Random(11)
    sets = {}
    for family in range(12):
        base = rng.sample(range(1000 * family, 1000 * family + 60), rng.choice([1, 5, 20, 40])) + list(range(-5, 0))
        for copy in range(8):
            kept = [s for s in base if rng.random() > 0.12 * rng.random()]
            sets[f"{family}-{copy}"] = sorted({*kept, *(rng.randrange(10**6) for _ in range(rng.randrange(3)))})
    df = spark.createDataFrame(list(sets.items()), "set_id string, shingles array<bigint>")
    for threshold in (0.5, 0.8, 1.0):
        expected = {}
        for a, b in itertools.combinations(sorted(sets), 2):
            x, y = set(sets[a]), set(sets[b])
            if x and len(x & y) / len(x | y) >= threshold:
                expected[(a, b)] = len(x & y) / len(x | y)
        assert expected
        assert {(r.a, r.b): r.similarity for r in similarity.similar_sets(df, threshold).collect()} == expected
