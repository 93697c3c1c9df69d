"""Corpus operators against brute force, on small made-up rows with odd ones."""

import hashlib
import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from relink.llm import copies, decontaminate, exchange, language_model, mixture, near_copies, repeats, suffixes

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, size string, _id int"


def made_up_texts(seed=5, n=60):
    """Invented texts: shared passages, copies, case variants, empty and null
    texts, odd white space and one long text."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "té") for b in ("na", "so", "pi", "", "x1", "ñu")] + ["A", "Été", "b."]
    text = lambda k: " ".join(rng.choices(words, k=k))
    passage = [text(70), text(50), text(49), text(13)]
    texts = [text(rng.randint(1, 160)) for _ in range(n)]
    for i in range(0, n, 3):
        texts[i] = f"{text(5)}\n{passage[i % 4]}\t {text(rng.randint(0, 9))}"
    texts += [texts[1], texts[1].upper(), texts[2], None, "", "  \n", "x", "x", text(4000), " " + texts[4] + " "]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "clash", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(params=[8 << 20, 3000], ids=["one chunk", "many chunks"])
def chunks(request, monkeypatch):
    monkeypatch.setattr(exchange, "CHUNK_BYTES", request.param)
    monkeypatch.setattr(exchange, "BLOCK_BYTES", request.param)


def covered(texts, length, counts):
    """Words in windows of ``length`` for which ``counts(holders, doc)`` is true."""
    words = {i: re.findall(WORD, t) for i, t in texts.items()}
    holders = {}
    for i, w in words.items():
        for k in range(len(w) - length + 1):
            holders.setdefault(tuple(w[k : k + length]), set()).add(i)
    out = {}
    for i, w in words.items():
        out[i] = [False] * len(w)
        for k in range(len(w) - length + 1):
            if counts(holders[tuple(w[k : k + length])], i):
                out[i][k : k + length] = [True] * length
    return words, out


def test_repeated_windows_go_from_later_documents(docs, texts, chunks):
    words, gone = covered(texts, 13, lambda holders, i: min(holders) < i)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs, "doc_id", "text").collect()}
    assert got == {i: (len(w), sum(gone[i]), " ".join(x for x, g in zip(w, gone[i]) if not g)) for i, w in words.items()}
    assert sum(map(sum, gone.values())) > 0


def test_shared_passages_cover_all_long_matches(docs, texts, chunks):
    words, shared = covered(texts, 50, lambda holders, i: len(holders) > 1)
    got = {i: [False] * len(w) for i, w in words.items()}
    for r in suffixes.shared_passages(docs, "doc_id", "text").collect():
        got[r["doc_id"]][r["from_word"] : r["to_word"]] = [True] * (r["to_word"] - r["from_word"])
        assert r["first_id"] <= r["doc_id"]
    assert got == shared and any(map(any, shared.values()))


def test_passages_side_by_side_keep_their_own_first_document(spark, chunks):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    docs = spark.createDataFrame([(1, f"x {a} y"), (5, f"{a} {b}"), (9, f"z {b} w")], "doc_id long, text string")
    got = sorted(tuple(r) for r in suffixes.shared_passages(docs, "doc_id", "text").collect())
    assert got == [(1, 1, 61, 1), (5, 0, 60, 1), (5, 60, 120, 5), (9, 1, 61, 5)]


def test_exact_copies_keep_the_largest_id(docs, texts):
    low = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    groups = {}
    for i, t in texts.items():
        groups.setdefault(low(t), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    find = lambda **k: {r["doc_id"]: tuple(r)[1:] for r in copies.find_copies(docs, "doc_id", "text", **k).collect()}
    assert find() == want
    # A digest that many different texts share changes nothing but the digest.
    weak = find(digest=lambda t: F.substring(copies.text_digest(t), 1, 1))
    assert {i: r[:3] for i, r in weak.items()} == {i: r[:3] for i, r in want.items()}
    kept = copies.drop_copies(docs, "doc_id", "text")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {max(g) for g in groups.values()}


def test_later_arrivals_meet_the_retained_state(spark, scratch):
    arrive = lambda ids: spark.createDataFrame([(i, d, "f") for i, d in ids], "_id long, _digest string, _file string").write.mode(
        "append").parquet(f"{scratch}/arrivals")
    arrive([(1, "a"), (2, "b")])
    copies.retained(spark, f"{scratch}/arrivals", f"{scratch}/state")
    arrive([(3, "a")])
    held = copies.retained(spark, f"{scratch}/arrivals", f"{scratch}/state").collect()
    assert {r["_digest"]: (r["_keep_id"], r["_copies"]) for r in held} == {"a": (3, 2), "b": (2, 1)}


def brute_fingerprint(text):
    words = re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs, texts):
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    kept = near_copies.drop_near_copies(docs, "doc_id", "text")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(root.values())
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_copies.near_copies(docs, "doc_id", "text").collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_links_connect_what_all_pairs_would(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    bits = {int(c) for c in centres}
    for c in centres:
        for _ in range(40):
            x = int(c)
            for b in rng.choice(64, rng.integers(1, 7), replace=False):
                x ^= 1 << int(b)
            bits.add(x)
    bits = sorted(bits)
    def roots(pairs):
        root = {b: b for b in bits}
        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            a, b = sorted((top(a), top(b)))
            root[b] = a
        return {b: top(b) for b in bits}
    frame = spark.createDataFrame([(b - 2**64 if b >= 2**63 else b,) for b in bits], "_bits long")
    links = near_copies.near_links(frame, 4).collect()
    assert roots((r["a"] % 2**64, r["b"] % 2**64) for r in links) == roots(
        p for p in combinations(bits, 2) if (p[0] ^ p[1]).bit_count() <= 4)
    assert all(any(set(t) <= set(four) for t in near_copies.TRIPLES) for four in combinations(range(8), 4))


def test_leaks_are_found_with_exchanged_slots(spark):
    item = "the train leaves at 12 and arrives at 15 after a stop of 12 minutes where Anna waits for it alone"
    plain = "nothing of this kind was ever said by anybody in the whole long history of that little town near the sea"
    rows = [
        (1, f"{plain} {item.upper()} {plain}"),
        (2, f"so {item.replace('12', '7').replace('15', '9').replace('Anna', 'Paula')} and on"),
        (3, f"so {item.replace('12', '7', 1).replace('15', '9')} and on"),  # 12 stands for both 7 and 12
        (4, plain), (5, None), (6, ""), (7, item),
    ]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(0, item), (1, None), (2, "x y")], "item_id int, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_leaks(docs, "doc_id", "text", items, "item_id", "text").collect()}
    assert 2 in got and got[2]["reparameterised"] and 7 in got and not got[7]["reparameterised"]
    assert not {3, 4, 5, 6} & set(got)
    left = decontaminate.drop_leaks(docs, "doc_id", "text", items, "item_id", "text")
    assert {r["doc_id"] for r in left.collect()} == {1, 2, 3, 4, 5, 6, 7} - set(got)


def test_leaks_of_one_window_are_found_at_every_position(spark):
    item = "seven grey herons stand beside the frozen mill"
    rows = [(n, " ".join([*"abcde"[:n], item, *"vwxyz"[n:]])) for n in range(6)] + [(9, item.replace("grey", "white"))]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(0, item)], "item_id int, text string")
    got = decontaminate.find_leaks(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert sorted((r["doc_id"], r["matched_words"]) for r in got) == [(n, 8) for n in range(6)]


def leaks(spark, item, *texts):
    """Documents among ``texts`` that are found to hold ``item``, and whether it was changed."""
    docs, items = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(0, item)], "item_id int, text string")
    return {r["doc_id"]: r["reparameterised"] for r in decontaminate.find_leaks(docs, "doc_id", "text", items, "item_id", "text").collect()}


def test_leaks_of_items_that_are_mostly_slots_are_found(spark):
    item = "12 km plus 7 km 300 m minus 4 km"
    assert leaks(spark, item, f"we ask {item} of you", "so 13 km plus 8 km 200 m minus 5 km it is", "12 km plus 7 km") == {0: False, 1: True}
    item = "add up these four 1 2 3 4 5 6 7 8 9 10"
    assert leaks(spark, item, f"now {item} quickly", "add up these four 11 12 13 14 15 16 17 18 19 20", "on 11 12 13 14 15 16 17 18 19 20") == {0: False, 1: True}
    item = "1 2 3 4 5 6 7 8 9"
    assert leaks(spark, item, f"count {item} now", "count 2 3 4 5 6 7 8 9 10 now") == {0: False}


def test_leaks_are_found_beside_an_inconsistent_slot(spark):
    item = "put 12 eggs into the bowl and stir them well until the sugar melts then wait a while and add 12 spoons of fine white flour"
    assert leaks(spark, item, item.replace("12 spoons", "7 spoons")) == {0: False}
    item = "if you have 3 apples and buy 5 more apples how many apples do you have"
    assert leaks(spark, item, item.replace("3", "4").replace("5", "4")) == {0: True}


def test_every_copied_item_is_found_wherever_it_stands(spark):
    """Made-up items and texts, against a search for the items' words."""
    rng = random.Random(8)
    word = lambda: rng.choice(["Anna", "Berlin", "buys", "three", "red", "apples", "at", "the", "old", "market", "7", "km", "é", "It"])
    items = [(i, " ".join(word() for _ in range(rng.randint(8, 12)))) for i in range(30)]
    around = lambda: " ".join(word() for _ in range(rng.randint(0, 4)))
    cases = [str, str.lower, str.upper, str.title]
    texts = [(i, f"{around()}{rng.choice([' ', '. ', ', '])}{rng.choice(cases)(t)} {around()}") for i, t in items] + [(99, "Anna buys apples"), (98, None)]
    plain = lambda t: " " + " ".join(re.findall(r"[^\W_]+", (t or "").lower())) + " "
    expected = {(d, i) for d, text in texts for i, t in items if plain(t) in plain(text)}
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} long, text string")
    got = decontaminate.find_leaks(frame(texts, "doc_id"), "doc_id", "text", frame(items, "item_id"), "item_id", "text").collect()
    assert len(expected) >= 30 and expected <= {(r["doc_id"], r["item_id"]) for r in got}
    assert not {98, 99} & {r["doc_id"] for r in got}


def test_leaks_are_found_in_any_case(spark):
    item = "after 5 minutes Tom gives Anna, who waits, 3 km of rope and Paul 2 kg of nails"
    texts = [f"{a} {t} {a}" for t in (item, item.lower(), item.upper()) for a in ("so", "SO")]
    assert leaks(spark, item, *texts) == dict.fromkeys(range(6), False)
    short = "for 5 minutes Tom and Anna saw Paul there"
    assert leaks(spark, short, *(f"so {t} then" for t in (short, short.lower(), short.upper()))) == dict.fromkeys(range(3), False)


def test_rows_are_judged_one_by_one_whatever_their_keys(spark):
    item = "seven grey herons stand beside the frozen mill"
    clean = ["nobody has ever seen the ships come back", "a quick walk along the wall does you good"]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, _row int")
    kept = lambda docs: sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    items = spark.createDataFrame([(0, item)], "item_id int, text string")
    rows = [(None, item, 1), (None, clean[0], 1), (3, item, 1), (3, clean[1], 1)]
    left = decontaminate.drop_leaks(frame(rows), "doc_id", "text", items, "item_id", "text")
    assert left.columns == ["doc_id", "text", "_row"] and kept(left) == [(3, clean[1]), (None, clean[0])]
    twice = [(1, clean[0], 1), (1, clean[0], 1), (None, clean[0], 1), (None, clean[1], 1), (None, clean[1], 1)]
    for drop in (copies.drop_copies, near_copies.drop_near_copies):
        assert kept(drop(frame(twice), "doc_id", "text")) == [(1, clean[0]), (None, clean[1])]


def test_mixture_meets_its_targets(docs, texts):
    sizes = {i: len(re.findall(WORD, t)) for i, t in texts.items()}
    mixed = mixture.mix(docs, "doc_id", "text", "source").collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixture.mix(docs.repartition(3), "doc_id", "text", "source").collect()))
    taken, target = {}, {}
    for r in mixed:
        assert r["size"] == sizes[r["doc_id"]] and r["words"] == len(re.findall(WORD, r["text"]))
        taken[r["source"]] = taken.get(r["source"], 0) + r["words"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert sorted(r["position"] for r in mixed) == list(range(1, len(mixed) + 1))


def test_targets_share_what_full_sources_leave():
    assert mixture.source_targets([10, 100, 100], [3, 1, 2], 315, 2).tolist() == pytest.approx([20, 295 / 3, 590 / 3])
    assert mixture.source_targets([0, 0], [3, 1], 0, 2).tolist() == [0, 0]


def test_splitting_tree_deals_every_block_once(spark):
    dealt = mixture.deal_blocks(spark, [40, 0, 7], 8, 3).collect()
    assert sorted((r["_no"], r["_slot"]) for r in dealt) == [(0, i) for i in range(40)] + [(2, i) for i in range(7)]
    assert {r["shard"] for r in dealt} == set(range(8))


def test_language_model_counts_and_beats_word_frequencies(docs, texts, chunks):
    learn = F.col("doc_id") % 10 != 0
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, "doc_id", "text", learn).collect()}
    low = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t)
    tokens = {i: [*re.findall(WORD, low(t)), None] for i, t in texts.items()}
    counts = {}
    for i, ws in tokens.items():
        for w in ws if i % 10 else ():
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
    held = [i for i in texts if i % 10 == 0]
    assert sum(got[i]["score"] for i in held) > sum(got[i]["base_score"] for i in held)


def context_tree(texts):
    """Context-tree weighting of the bytes of ``texts``, node by node: the log10
    probability of a token's bytes after those before it."""
    def nodes(before, prefix):
        last, word = (bytes(6) + before)[-6:], before.rpartition(b" ")[2]
        return [(d, last[6 - d :], prefix) for d in range(7)] + [(7, last + (word if len(word) > 6 else b""), prefix)]

    def decisions(before, token):
        for i, byte in enumerate(token):
            for k in range(8):
                yield nodes(before + token[:i], (k, byte >> 8 - k)), byte >> 7 - k & 1

    counts, children = {}, {}
    for text in texts:
        for path, bit in decisions(b"", text):
            for node, deeper in zip(path, [*path[1:], None]):
                counts.setdefault(node, [0, 0])[bit] += 1
                children.setdefault(node, set()).add(deeper)
    own = {n: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for n, (a, b) in counts.items()}
    weighted, share = {}, {}
    for node in sorted(counts, key=lambda n: -n[0]):
        below = sum(weighted[c] for c in children[node]) if node[0] < 7 else -math.inf
        total = np.logaddexp(own[node], below)
        share[node], weighted[node] = math.exp(own[node] - total), total - (math.log(2) if node[0] < 7 else 0)

    def cost(before, token):
        total = 0
        for path, bit in decisions(before, token):
            chance, left, last = 0, 1, 0.5
            for node in path:
                if node in counts:
                    last = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
                    chance, left = chance + left * share[node] * last, left * (1 - share[node])
            total += math.log10(chance + left * last)
        return total

    return cost


def test_keys_are_found_whatever_slots_they_share():
    """Also those that only a later table can tell apart."""
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 5000):
        distinct = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64) >> np.uint64(int(rng.integers(0, 40))))
        place = rng.integers(0, max(1, len(distinct)), 3 * len(distinct))
        assert (language_model._finder(distinct)(distinct[place]) == place).all()


def test_language_model_is_a_probability_in_every_context(spark, chunks):
    # Made-up words; each context is followed by some of them or by the text's end.
    rng = random.Random(3)
    words = ["yes", "no", "it", "so", "asunusuallylong", "asunusuallyshort"]
    learned = [" ".join(rng.choices(words[:5], k=rng.randint(3, 9))) for _ in range(300)]
    asked = ["", *words, *(" ".join(rng.choices(words, k=rng.randint(4, 12))) for _ in range(60))]
    rows = [(i, t, i < len(learned)) for i, t in enumerate(learned + asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, "doc_id", "text", F.col("learn")).collect()}
    score = {t: got[len(learned) + i] for i, t in enumerate(asked)}
    coded = lambda tokens: b"".join(b"\n" if w is None else w.encode() + b" " for w in tokens)
    cost = context_tree([coded([*t.split(), None]) for t in learned])
    assert 0.95 < sum(10 ** cost(b"", coded([w])) for w in [None, *words]) <= 1 + 1e-5
    after = {}
    for t in learned:
        tokens = [*t.split(), None]
        for k in range(4, len(tokens)):
            after.setdefault(tuple(tokens[k - 4 : k]), []).append(tokens[k])

    def chance(before, token):
        seen = after.get(tuple(before[-4:]), []) if len(before) >= 4 else []
        return (seen.count(token) + 0.5 * 10 ** cost(coded(before), coded([token]))) / (len(seen) + 0.5)

    for context in after:
        assert sum(chance(context, token) for token in [None, *words]) <= 1 + 1e-5
    for t in asked:
        tokens = [*t.split(), None]
        assert score[t] == pytest.approx(sum(np.log10(chance(tokens[:k], w)) for k, w in enumerate(tokens)), rel=1e-4)


def test_regular_long_words_stay_apart(spark):
    # Made-up words of two letters in an order whose polynomial hashes are equal for every base.
    ordered = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    swapped = ordered.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{ordered} {rest}"), (2, f"{swapped} {rest}"), (3, f"{ordered} {rest}")], "doc_id long, text string")
    got = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(docs, "doc_id", "text").collect()}
    assert got == {1: 0, 2: 0, 3: 13}


def test_rows_of_one_key_spread_over_chunks(spark, chunks):
    docs = spark.createDataFrame([(None, f"{i} " * 40) for i in range(200)], "doc_id long, text string")
    dealt, _, n = exchange.deal(docs, "doc_id", "text")
    assert dealt.select("_chunk").distinct().count() > n // 2


@pytest.mark.parametrize("job", [
    lambda d: repeats.remove_repeats(d, "doc_id", "text"), lambda d: suffixes.shared_passages(d, "doc_id", "text"),
    lambda d: copies.find_copies(d, "doc_id", "text"), lambda d: near_copies.near_copies(d, "doc_id", "text"),
    lambda d: mixture.mix(d, "doc_id", "text", "source"), lambda d: language_model.score_texts(d, "doc_id", "text", F.lit(True)),
])
def test_empty_table_and_null_keys(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
    job(spark.createDataFrame([(None, None, None, None, None), (None, "a b", None, None, None), (1, "a b", None, None, None)], SCHEMA)).collect()
