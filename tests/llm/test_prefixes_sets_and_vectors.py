"""Prefix tries, shingle groups and whitening against brute force, on small
made-up rows with odd ones among them."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from relink.llm import prefix_trie, shared_shingles, whitening


# -- conversation prefixes --------------------------------------------------

def made_up_turns(seed):
    """Invented turns: conversations that start alike, copies, one that is the
    start of another, and null turn numbers, roles and texts."""
    rng = random.Random(seed)
    rows = []
    for conv in range(-3, 60):
        for turn in range(rng.choice([1, 2, 3, 6])):
            text = rng.choice(["hi", "hello", "é", "", None]) if turn < 2 else rng.choice(["yes", f"no {conv % 9}"])
            rows.append((conv, None if turn == 0 else turn, [None, "user", "assistant"][turn % 3], text, "clash"))
    rows += [(100 + c, t, "user", "same", "clash") for c in range(3000, 4500) for t in range(2)]
    rows += [(1, 2, "user", "twice", "clash")] * 2 + [(None, 1, "user", "nobody's", "clash")]
    return rows


def brute_force_trie(convs):
    """Rows of the trie of ``{conv: ((id, size), ...)}``."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        below, own = children.get(prefix, []), members[prefix]
        leaves[prefix] = sum(leaves[b] for b in below) or 1
        saved[prefix] = (len(own) - 1) * (prefix[-1][1] if prefix else 0) + sum(saved[b] for b in below)
        ends = ",".join(str(c) for c in sorted(own) if convs[c] == prefix)
        rows.append((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own), len(below),
                     leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("range_bytes", [4 << 20, 300], ids=["one range", "many ranges"])
def test_trie_equals_brute_force(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(prefix_trie, "RANGE_BYTES", range_bytes)
    rows = spark.createDataFrame(made_up_turns(range_bytes), "conv_id long, turn long, role string, text string, id string")
    convs = prefix_trie.turn_sequences(rows, "conv_id", "turn", "role", "text").cache()
    turnless = convs.limit(2).select((F.col("conv") + 10_000).alias("conv"), F.slice("turns", 1, F.lit(0)).alias("turns"))
    convs = convs.unionByName(turnless)
    given = {r["conv"]: tuple((bytes(t["id"]), t["size"]) for t in r["turns"]) for r in convs.collect()}
    assert None not in given and len(given[1]) >= 2
    assert sorted(map(tuple, prefix_trie.prefix_trie(convs).collect()), key=repr) == brute_force_trie(given)


def test_turns_of_different_role_and_text_differ(spark):
    rows = spark.createDataFrame([(1, 1, "ab", "c"), (2, 1, "a", "bc"), (3, 1, None, "x"), (4, 1, "", "x")], "c long, t int, r string, x string")
    ids = {r["conv"]: bytes(r["turns"][0]["id"]) for r in prefix_trie.turn_sequences(rows, "c", "t", "r", "x").collect()}
    assert ids[1] != ids[2] and ids[3] == ids[4]


def test_trie_of_no_conversations_is_empty(spark):
    rows = spark.createDataFrame([], "c long, t int, r string, x string")
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(rows, "c", "t", "r", "x")).collect() == []


def test_branches_keep_every_child_as_they_grow():
    rng, top = random.Random(3), prefix_trie.Branch(b"")
    keys = list({bytes([a]) + rng.randbytes(3) for a in range(256)} | {b"\x00ab" + bytes([b]) for b in range(0, 256, 5)})
    rng.shuffle(keys)
    for i, key in enumerate(keys):
        prefix_trie.insert(top, key, i)
    found, stack = {}, [(top, b"")]
    while stack:
        node, path = stack.pop()
        path += node.path
        if node.value is not None:
            found[path] = node.value
        stack += [(kid, path) for kid in node.kids if kid]
    assert found == {k: i for i, k in enumerate(keys)}


# -- shingle groups ---------------------------------------------------------

def made_up_documents(seed=9):
    """Invented texts with copies, near copies around the limit, case variants,
    short, empty and null texts, a long one, and null and repeated ids."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randint(0, 400)}"
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice([3, 12, 60]))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 12)):
            changed = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 12))):
                changed[rng.randrange(len(changed))] = word()
            texts.append("\t".join(changed))
    texts += [texts[0].upper(), None, "", " \n", "one", "ONE", "one two", "é", "É", " ".join(word() for _ in range(5000))]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(3, texts[8], 5), (None, texts[0], 5), (None, "nobody else's words", 5)]
    rng.shuffle(rows)
    return rows


def brute_force_groups(rows, length, percent):
    """``(id, set size, smallest id of the group)`` of each row."""
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for g, (key, _, _) in zip(group, rows):
        low[g] = min((x for x in (low.get(g), key) if x is not None), default=None)
    return sorted(((k, len(s), low[g]) for (k, _, _), s, g in zip(rows, sets, group)), key=repr), len(low)


@pytest.mark.parametrize("length, percent", [(2, 80), (5, 80), (1, 60)])
def test_groups_equal_brute_force(spark, length, percent):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int").repartition(3)
    got = shared_shingles.shingle_groups(docs, "doc_id", "text", length, percent).collect()
    expected, groups = brute_force_groups(rows, length, percent)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=repr) == expected
    assert sum(r["kept"] for r in got) == groups


def test_a_band_whose_centre_matches_nothing_still_connects_the_rest(spark, monkeypatch):
    """With one band for all sets, its centre is unlike the near copies in it."""
    monkeypatch.setattr(shared_shingles, "band_keys", lambda found: np.ones((len(found), 1), np.uint64))
    words = [f"x{i}" for i in range(40)]
    texts = ["a b c d", " ".join(words), " ".join(words[:-1]), " ".join(words[1:]), "e f g h"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in shared_shingles.shingle_groups(docs, "doc_id", "text", 2).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4}


def test_a_large_family_below_the_limit_is_grouped_without_comparing_all_its_pairs(spark, monkeypatch):
    """Invented copies of one text, most of them changed a little too much to be
    linked, some shortened, and some copied again with few changes."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    changed = lambda words, times: [f"x{rng.randrange(3000)}" if i in times else w for i, w in enumerate(words)]
    family = [changed(base, rng.sample(range(120), rng.randint(2, 14))) for _ in range(250)]
    family += [words[: rng.randint(85, 118)] for words in family[:30]] + [changed(w, rng.sample(range(80), 5)) for w in family[30:60]]
    rows = [(i, " ".join(words), 0) for i, words in enumerate(family)]
    read, similar = [], shared_shingles.similar

    def counted(pairs, *others):
        read.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(shared_shingles, "similar", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int").coalesce(2)
    got = shared_shingles.shingle_groups(docs, "doc_id", "text", 2).collect()
    expected, groups = brute_force_groups(rows, 2, 80)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=repr) == expected
    assert 20 < groups < len(rows) - 20
    assert sum(read) < 20 * len(rows), read


@pytest.mark.parametrize("length, percent", [(2, 80), (1, 60)])
def test_families_of_any_size_are_grouped_as_by_brute_force(spark, monkeypatch, length, percent):
    """With one band for all sets and no direct comparison, differences alone decide."""
    monkeypatch.setattr(shared_shingles, "band_keys", lambda found: np.ones((len(found), 1), np.uint64))
    monkeypatch.setattr(shared_shingles, "FEW", 1)
    rows = made_up_documents(seed=12)
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int").repartition(3)
    got = shared_shingles.shingle_groups(docs, "doc_id", "text", length, percent).collect()
    expected, _ = brute_force_groups(rows, length, percent)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=repr) == expected


def test_no_documents_give_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shared_shingles.shingle_groups(docs, "doc_id", "text").collect() == []


def test_sketches_estimate_high_similarities():
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 2**63, 1000, dtype=np.uint64) for _ in range(200)]
    near = [np.concatenate([s[:900], rng.integers(0, 2**63, 100, dtype=np.uint64)]) for s in sets]  # similarity 9 / 11
    starts = np.arange(200) * 1000
    one, other = (shared_shingles.odd_sketches(shared_shingles.samples(np.concatenate(s), starts)) for s in (sets, near))
    differ = np.bitwise_count(one ^ other).sum(1)
    estimate = 1 + shared_shingles.SKETCH_BITS / (4 * shared_shingles.SAMPLES) * np.log(1 - 2 * differ / shared_shingles.SKETCH_BITS)
    assert abs(estimate.mean() - 9 / 11) < 0.01
    assert (differ <= shared_shingles.most_differing_bits(0.8)).all()


# -- whitening --------------------------------------------------------------

def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 10**6
    vectors[:, 5] = vectors[:, 0] + 3  # a direction without variance
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(500 + i, vectors[0].tolist(), "clash") for i in range(70)]
    odd = [(900, None, ""), (901, [1, None, 3, 4, 5, 6], ""), (902, [], ""), (903, [1, 2], ""), (None, vectors[1].tolist(), ""), (7, vectors[2].tolist(), "")]
    table = spark.createDataFrame(rows + odd, "id long, v array<bigint>, whitened string").repartition(4)
    got, learned = whitening.whiten(table, "id", "v", most=8)
    got = got.collect()
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, directions = values[:0:-1], directions[:, :0:-1]
    assert learned.n == len(distinct) and learned.sums == distinct.sum(0).tolist() and learned.identity_error < 1e-9
    assert np.allclose(learned.explained, values / values.sum())
    assert len(got) == len(rows) + 2 and sum(r["id"] == 7 for r in got) == 2
    found = np.array([r["whitened"] for r in got])
    expected = (np.array([r["v"] for r in got]) - distinct.mean(0)) @ directions / np.sqrt(values)
    assert np.allclose(found, expected * np.sign((found * expected).sum(0)))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])]])
def test_vectors_that_do_not_vary_give_no_components(spark, rows):
    got, learned = whitening.whiten(spark.createDataFrame(rows, "id long, v array<bigint>"), "id", "v")
    assert got.collect() == [] and learned is None


def test_fixed_point_leaves_out_what_has_no_place(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([None],), ([1e30],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(whitening.fixed_point(F.col("v"))).collect()
    assert [r[0] for r in got] == [[1_000_032, 999_999], None, None, None, None, None, []]
