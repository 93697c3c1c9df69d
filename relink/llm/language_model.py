"""Score texts with a language model learned from the corpus itself.

A text is a sequence of lower-cased words and an end.  It is coded byte by byte
with context-tree weighting (:mod:`relink.llm.context_tree`).  Over that lie
contexts of whole words: where the words before a word or an end were seen
in other training documents, what followed there shares most of the probability,
and the byte model shares out the rest.  So the probabilities of all that can
follow add up to one.

Nothing that grows with the corpus is broadcast or collected: chunks of
documents ask for the words and bytes they hold, and get their counts and costs
back.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.llm.context_tree import END_OF_TEXT, END_OF_WORD, byte_costs, byte_keys, near_nodes, near_state, summed
from relink.llm.exchange import CHUNK_BYTES, LAST, SENT, answer_bits, by_block, deal, sent, tell_repeated
from relink.llm.text import (
    WordHasher, fold, is_space, lowered, mix64, pack, pack_sorted, row_slices, run_starts, text_bytes, unpack, unpack_sorted, word_spans,
)

BEFORE = 4  # words of a whole-word context
ESCAPE = 0.5  # weight of the byte model against one sighting of a context
FINE = 1 << 16  # steps in which a byte's cost is sent; rounded so that no probability grows
_NEAR = "_node int, _ones long, _all long, _below long"
TOTALS = -1  # stands in a node's place for the numbers of training tokens and of distinct ones
_FACTORS = np.random.default_rng(61).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NEAREST = mix64(np.arange(65536, dtype=np.uint64) + np.uint64(1)) >> np.uint64(32)  # spreads the two nearest bytes over blocks


def _join(*parts: bytes) -> bytes:
    return np.array([len(parts), *(len(p) for p in parts)], np.int64).tobytes() + b"".join(parts)


def _split(joined: bytes) -> list[bytes]:
    n = int(np.frombuffer(joined, np.int64, 1)[0])
    ends = np.cumsum(np.frombuffer(joined, np.int64, n + 1)[1:]) + 8 * (n + 1)
    return [joined[a:b] for a, b in zip([8 * (n + 1), *ends], ends)]


class _Chunk:
    """Tokens of one chunk of documents, each text's end among them, computed
    alike in each pass; their bytes only where ``coded``."""

    def __init__(self, table: pa.Table, coded: bool = True):
        data, offsets = text_bytes(table.column("_text"))
        hasher, learn = WordHasher(41), table.column("_learn").to_numpy().astype(bool)
        end_token = hasher.words(np.array([END_OF_TEXT], np.uint8), np.array([0]), np.array([1]))[0]
        tokens, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        contexts, at, total = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        texts, sizes = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)]
        for part in row_slices(offsets):
            raw = lowered(data[offsets[part.start] : offsets[part.stop]])
            starts, ends, begin = word_spans(raw, offsets[part.start : part.stop + 1] - offsets[part.start])
            found = np.insert(hasher.words(raw, starts, ends), begin[1:], end_token)
            size = np.insert(ends - starts, begin[1:], 0) + 1
            begin = begin + np.arange(len(begin))
            if coded:  # each word's bytes with one space, each text's end as a byte of its own
                last = np.cumsum(size) - 1
                inside = np.ones(last[-1] + 1, bool)
                inside[last] = False
                text = np.full(len(inside), END_OF_WORD, np.uint8)
                text[inside] = raw[~is_space(raw)]
                text[last[begin[1:] - 1]] = END_OF_TEXT
                texts.append(text)
                sizes.append(size)
            if len(found) > BEFORE:
                before = hasher.runs(found, BEFORE)[:-1]
                usable = np.flatnonzero(run_starts(begin, BEFORE + 1)[: len(before)])
                contexts.append(mix64(before[usable]))
                at.append(usable + BEFORE + total)
            tokens.append(found)
            first.append(begin[1:] + total)
            total += len(found)
        self.coded, self.offsets = np.concatenate(texts), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        self.tokens, self.first = np.concatenate(tokens), np.concatenate(first)
        self.contexts, self.at = np.concatenate(contexts), np.concatenate(at)
        self.distinct, self.word = np.unique(self.tokens, return_inverse=True)
        self.word = self.word.astype(np.min_scalar_type(len(self.distinct)))
        self.learned = np.repeat(learn, np.diff(self.first))
        self.texts = len(learn)

    def vocabulary(self, blocks: int):
        """By block: hashes of the chunk's distinct words and their number in training texts."""
        counts = np.bincount(self.word, self.learned, minlength=len(self.distinct)).astype(np.int64)
        for b, places in by_block(self.distinct, blocks):
            yield b, self.distinct[places], counts[places]

    def byte_keys(self) -> np.ndarray:
        """The key of every byte in its context."""
        out, of_text = np.empty(len(self.coded), np.uint64), self.offsets[self.first]
        for part in row_slices(of_text):
            a, b = self.first[part.start], self.first[part.stop]
            begin, end = self.offsets[a], self.offsets[b]
            out[begin:end] = byte_keys(self.coded[begin:end], self.offsets[a : b + 1] - begin, of_text[part.start : part.stop + 1] - begin)
        return out

    def byte_counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys, ascending, and their number in training texts."""
        learns = np.repeat(self.learned, np.diff(self.offsets))
        learned, number = _distinct(keys[learns])
        other, _ = _distinct(keys[~learns])
        distinct = _distinct(np.concatenate([learned, other]))[0]
        counts = np.zeros(len(distinct), np.int64)
        counts[np.searchsorted(distinct, learned)] = number
        return distinct, counts

    def token_costs(self, keys: np.ndarray, distinct: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Each token's cost from those of the ``distinct`` keys."""
        each, find = np.empty(len(keys)), _finder(distinct)
        for a in range(0, len(keys), 1 << 18):
            each[a : a + (1 << 18)] = costs[find(keys[a : a + (1 << 18)])]
        return np.add.reduceat(each, self.offsets[:-1]) if len(keys) else np.zeros(0)

    def keep_repeated(self, replies: dict[int, bytes], blocks: int) -> None:
        """Drop the contexts that occur once in all documents: nobody else can
        tell what follows them."""
        several = np.zeros(len(self.contexts), bool)
        for b, places in by_block(self.contexts, blocks):
            several[places] = answer_bits(replies[blocks + b], len(places))
        self.contexts, self.at = self.contexts[several], self.at[several]

    def seen(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct whole-word context with each next word: the context's
        hash, the word's place in ``distinct`` and their number in training
        texts; and for each occurrence its place among them."""
        following = self.word[self.at]
        order = np.argsort(self.contexts + following * _FACTORS[0])  # equal pairs lie together, in whatever order
        context, following = self.contexts[order], following[order]
        new = np.ones(len(order), bool)
        new[1:] = (context[1:] != context[:-1]) | (following[1:] != following[:-1])
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        counts = np.bincount(place, self.learned[self.at], minlength=int(new.sum())).astype(np.int64)
        return context[new], following[new], counts, place


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, ascending, and their numbers."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return values[first], np.diff(np.append(first, len(values)))


def _finder(distinct: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the places in ``distinct`` of keys that are all there.

    Each key has one slot of a table.  Where several share a slot, one keeps it
    and the others go to a smaller table."""
    tables, rest = [], np.arange(len(distinct), dtype=np.int32)
    while len(rest):
        factor = _FACTORS[len(tables) % len(_FACTORS)]
        shift = np.uint64(63 - len(rest).bit_length())
        slot = (distinct[rest] * factor >> shift).astype(np.int64)
        table = np.zeros(1 << 64 - int(shift), np.int32)
        table[slot] = rest
        tables.append((factor, shift, table))
        rest = rest[table[slot] != rest]

    def find(keys: np.ndarray) -> np.ndarray:
        place, todo, asked = np.zeros(len(keys), np.int32), slice(None), keys
        for factor, shift, table in tables:
            found = table[(asked * factor >> shift).view(np.int64)]
            place[todo] = found
            other = np.flatnonzero(distinct[found] != asked)
            todo, asked = other if isinstance(todo, slice) else todo[other], asked[other]
        return place

    return find


def _by_context(keys: np.ndarray, blocks: int):
    """Blocks by the two nearest bytes of the context, and the places of their
    keys in the given order."""
    block = (_NEAREST * np.uint64(blocks) >> np.uint64(32)).astype(np.min_scalar_type(blocks))[(keys >> np.uint64(48)).astype(np.int64)]
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), order[cuts[b] : cuts[b + 1]]


def _summed(table: pa.Table, unpack_keys: Callable = unpack) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys of a block with their counts in training texts, and the
    places of each chunk's keys among them."""
    parts = [_split(p) for p in table.column("_sent").to_pylist()]
    keys = [unpack_keys(p[0], np.uint64) for p in parts]
    distinct, counts, place = summed(np.concatenate(keys), np.concatenate([unpack(p[1], np.int64) for p in parts]))
    return distinct, counts, np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def _tell_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Answer each chunk with its words' counts."""
    _, counts, places = _summed(table, unpack_sorted)
    return pa.table({"_chunk": table.column("_chunk"), "_block": pa.array([key[0].as_py()] * len(places), pa.int32()),
                     "_sent": pa.array([pack(counts[p]) for p in places], pa.binary())})


def _join_subtrees(table: pa.Table) -> pa.Table:
    """The two depths above all subtrees, which have at most 65 536 nodes, and
    the numbers of training tokens and of distinct ones."""
    node, *sums = (table.column(c).to_numpy() for c in ("_node", "_ones", "_all", "_below"))
    near = near_state(*(x[node != TOTALS] for x in (node, *sums)))
    totals = b" ".join(b"%d" % x[node == TOTALS].sum() for x in sums[:2])
    return pa.table({"_near": pa.array([pack(near.ravel())], pa.binary()), "_totals": pa.array([totals], pa.binary())})


def _count_contexts(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """For each whole-word context and next word that a chunk met: how often all
    training texts have the context, and how often with that word."""
    parts = [_split(p) for p in table.column("_sent").to_pylist()]
    context = np.concatenate([unpack_sorted(p[0], np.uint64) for p in parts])
    words = [unpack_sorted(p[1], np.uint64) for p in parts]
    distinct, word = np.unique(np.concatenate(words), return_inverse=True)
    word = np.split(word.astype(np.min_scalar_type(len(distinct))), np.cumsum([len(w) for w in words])[:-1])
    following = np.concatenate([w[unpack(p[2], np.uint32)] for w, p in zip(word, parts)])
    counts = [unpack(p[3], np.int64) for p in parts]
    order = np.lexsort((following, context))
    c, f, number = context[order], following[order], np.concatenate(counts)[order]
    new = np.concatenate(([True], c[1:] != c[:-1]))
    new_word = new | np.concatenate(([True], f[1:] != f[:-1]))
    cuts = np.cumsum([len(n) for n in counts])[:-1]

    def times(begins: np.ndarray) -> list[np.ndarray]:
        out = np.empty(len(order), np.int64)
        out[order] = np.add.reduceat(number, np.flatnonzero(begins))[np.cumsum(begins) - 1]
        return np.split(out, cuts)

    return pa.table({"_chunk": table.column("_chunk"), "_block": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                     "_sent": pa.array([_join(pack(x), pack(y)) for x, y in zip(times(new), times(new_word))], pa.binary())})


def score_texts(docs: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that training texts hold), ``train_tokens`` (of all
    training texts), ``base_score`` (of a smoothed word-frequency model),
    ``score`` (the model's log10 probability of the text) and
    ``bits_per_byte``, its code length.

    Rows where ``learn`` is true are training texts; a training text's own words
    don't count as a sighting of its contexts.  Keys are integers.  A null text
    is an empty one, which is an end only.  Without any training text every
    byte is equally likely."""
    dealt, blocks, n_chunks = deal(docs, key, text, F.coalesce(learn, F.lit(False)).alias("_learn"))
    # Enough of a context's hash that few of those found more than once are not.
    short = np.uint64(max(0, 60 - (n_chunks * CHUNK_BYTES).bit_length()))

    def send_facts(chunk: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        c = _Chunk(table)
        parts = [(b, _join(pack_sorted(hashes), pack(counts))) for b, hashes, counts in c.vocabulary(blocks)]
        parts += [(blocks + b, pack_sorted(c.contexts[p] >> short)) for b, p in by_block(c.contexts, blocks)]
        keys, counts = c.byte_counts(c.byte_keys())
        parts += [(2 * blocks + b, _join(pack(keys[p]), pack(counts[p]))) for b, p in _by_context(keys, blocks)]
        return sent(chunk[0].as_py(), parts)

    def tell_facts(block: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if block[0].as_py() < blocks:
            return _tell_words(block, table)
        return tell_repeated(block, table) if block[0].as_py() < 2 * blocks else sent(0, [])

    def grow(block: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """What the depths above need of a block's subtrees, or the totals of its words."""
        found = [np.zeros(0, np.int64)] * 4
        if block[0].as_py() >= 2 * blocks:
            found = near_nodes(*_summed(table)[:2])
        elif block[0].as_py() < blocks:
            counts = _summed(table, unpack_sorted)[1]
            found = [[TOTALS], [counts.sum()], [(counts > 0).sum()], [0]]
        return pa.table({n: pa.array(x, t) for n, x, t in zip(("_node", "_ones", "_all", "_below"), found, (pa.int32(), *[pa.int64()] * 3))})

    def weigh(block, table, above):
        """Answer each chunk with the cost of each of its bytes."""
        if not table.num_rows or block[0].as_py() < 2 * blocks:
            return sent(0, [])
        keys, counts, places = _summed(table)
        costs = byte_costs(keys, counts, unpack(above.column("_near")[0].as_py(), np.float64).reshape(3, -1))
        costs = np.ceil(-FINE * costs).astype(np.uint32)
        return pa.table({"_chunk": table.column("_chunk"), "_block": pa.array([block[0].as_py()] * len(places), pa.int32()),
                         "_sent": pa.array([pack(costs[p]) for p in places], pa.binary())})

    def send_contexts(chunk, table, told):
        if not table.num_rows:
            return sent(0, [])
        c = _Chunk(table, coded=False)
        c.keep_repeated(dict(zip(told.column("_block").to_pylist(), told.column("_sent").to_pylist())), blocks)
        context, following, counts, _ = c.seen()
        parts = []
        for b, places in by_block(context, blocks):
            words, word = np.unique(following[places], return_inverse=True)
            parts.append((b, _join(pack_sorted(context[places] >> np.uint64(16)), pack_sorted(c.distinct[words]),
                                   pack(word.astype(np.uint32)), pack(counts[places]))))
        return sent(chunk[0].as_py(), parts)

    def score(key, table, told):
        if not table.num_rows:  # more chunks than documents
            return pa.table({"_id": pa.array([], pa.int64()), **{n: pa.array([], pa.int64()) for n in ("train_tokens", "n_tokens", "n_known")},
                             **{n: pa.array([], pa.float64()) for n in ("base_score", "score", "bits_per_byte")}})
        c = _Chunk(table)
        reply = {(k, b): s for k, b, s in zip(*(told.column(x).to_pylist() for x in ("_kind", "_block", "_sent")))}
        count = np.zeros(len(c.distinct), np.int64)
        for b, places in by_block(c.distinct, blocks):
            count[places] = unpack(reply[0, b], np.int64)
        count = count[c.word]
        keys = c.byte_keys()
        distinct = _distinct(keys)[0]
        costs = np.zeros(len(distinct), np.float32)
        for b, places in _by_context(distinct, blocks):
            costs[places] = unpack(reply[0, 2 * blocks + b], np.uint32) / -FINE
        cost = c.token_costs(keys, distinct, costs)
        c.keep_repeated({b: s for (kind, b), s in reply.items() if kind == 0}, blocks)
        context, _, _, place = c.seen()
        seen, same = np.zeros(len(context), np.int64), np.zeros(len(context), np.int64)
        for b, places in by_block(context, blocks):
            seen[places], same[places] = (unpack(x, np.int64) for x in _split(reply[1, b]))
        own, byte = c.learned[c.at], cost[c.at]
        seen, same = seen[place] - own, same[place] - own
        cost[c.at] = np.where(same > 0, np.log10(np.maximum(same, 1) + ESCAPE * 10**byte), np.log10(ESCAPE) + byte) - np.log10(seen + ESCAPE)
        tokens, known = (int(x) for x in reply[2, 0].split())
        base = lambda n: np.log10((n + 0.1) / (tokens + 0.1 * (known + 1)))
        sums = lambda values: np.bincount(np.repeat(np.arange(c.texts), np.diff(c.first)), values, minlength=c.texts)
        total = sums(cost)
        size = np.diff(text_bytes(table.column("_text"))[1]) + 1
        return pa.table({
            "_id": table.column("_id"), "train_tokens": pa.array(np.full(c.texts, tokens)), "n_tokens": pa.array(np.diff(c.first)),
            "n_known": pa.array(sums(count > 0).astype(np.int64)), "base_score": pa.array(sums(base(count))), "score": pa.array(total), "bits_per_byte": pa.array(-total / np.log10(2) / size),
        })

    chunks = dealt.groupBy("_chunk")
    asked = chunks.applyInArrow(send_facts, SENT).groupBy("_block")
    facts = asked.applyInArrow(tell_facts, SENT)
    nodes = asked.applyInArrow(grow, _NEAR).groupBy("_node").agg(*[F.sum(c).alias(c) for c in ("_ones", "_all", "_below")])
    joined = nodes.groupBy().applyInArrow(_join_subtrees, "_near binary, _totals binary")
    totals = joined.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk"), F.lit(0).alias("_block"), F.col("_totals").alias("_sent"), F.lit(2).alias("_kind")
    )
    above = joined.select(
        F.explode(F.sequence(F.lit(2 * blocks), F.lit(3 * blocks - 1))).alias("_block"), "_near"
    )
    costs = asked.cogroup(above.groupBy("_block")).applyInArrow(weigh, SENT)
    contexts = chunks.cogroup(facts.where(F.col("_block") >= blocks).groupBy("_chunk")).applyInArrow(send_contexts, SENT).groupBy("_block").applyInArrow(_count_contexts, SENT).withColumn("_kind", F.lit(1))
    told = facts.unionByName(costs).withColumn("_kind", F.lit(0))
    scored = chunks.cogroup(told.unionByName(contexts).unionByName(totals).groupBy("_chunk")).applyInArrow(
        score, "_id long, train_tokens long, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    return scored.select(F.nullif("_id", F.lit(LAST)).alias(key), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document; a tenth of the ids is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_texts(docs, "doc_id", "text", fold(F.col("doc_id"), 10) != 0)
    return scored.withColumn("held_out", fold(F.col("doc_id"), 10) == 0)
