"""Toxic spans by a linear-chain conditional random field.

Only whole documents are labelled, so tokens are labelled first: those that
best explain the toxic documents of the sample and hardly occur in others.
The field learns from them, with each token's neighbours, which tokens are
toxic.  Forward-backward marginals of all tokens give the offending spans and,
scaled to the documents' labels, a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relink.llm.text import WordHasher, fold, lowered, row_slices, text_bytes
from relink.llm.training import Adam, labelled_sample, sigmoid

SLOTS = 1 << 18  # of the table that holds the words' weights
CHAIN = 32  # tokens of a piece of a document's chain, which are computed side by side
MOST_LABELLED = 6_000
LONGEST_LABELLED = 200_000  # bytes; longer documents are scored, not learned from

_TOKEN = np.zeros(256, bool)
_TOKEN[97:123] = _TOKEN[48:58] = _TOKEN[128:] = True


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every token (a run of letters and digits,
    lower-cased), and each row's first token."""
    data = lowered(data)
    inside, edge = _TOKEN[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    hashes = WordHasher(5).words(data, starts, ends) >> np.uint64(32)
    return hashes.astype(np.uint32), starts, ends, np.searchsorted(starts, offsets)


def toxic_vocabulary(documents: list[np.ndarray], toxic: np.ndarray, words: int) -> np.ndarray:
    """Tokens (numbers below ``words``) that explain the toxic documents: the most telling one first,
    then the most telling for the documents that it leaves unexplained.  A
    token counts only if its share of toxic documents can't be chance among so
    many tokens."""
    distinct = [np.unique(d) for d in documents]
    everywhere = np.bincount(np.concatenate([*distinct, [0]]).astype(np.int64), minlength=words)
    rate, least = max(toxic.mean(), 1e-9), np.log(max(2, np.count_nonzero(everywhere)))
    left, chosen = [d for d, t in zip(distinct, toxic) if t], []
    in_toxic = np.bincount(np.concatenate([*left, [0]]).astype(np.int64), minlength=words)
    n, k = np.maximum(everywhere, 1), np.minimum(in_toxic, everywhere)
    other = n - k
    surprise = k * np.log(np.maximum(k, 1) / n / rate) + other * np.log(np.maximum(other, 1) / n / max(1 - rate, 1e-9))
    telling = (k >= 0.8 * n) & (surprise > least)
    while left:
        seen = np.bincount(np.concatenate(left).astype(np.int64), minlength=words) * telling
        if not seen.max():
            break
        best = int(seen.argmax())
        chosen.append(best)
        left = [d for d in left if best not in d]
    return np.array(chosen, np.int64)


def chains(word: np.ndarray, first: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """For every piece and place the token there, or -1; and the features of
    every token: its own word, the one before and the one after.  At a
    document's ends the neighbour is ``words - 1``, which stands for none."""
    count = np.diff(first)
    rows = -(-count // CHAIN)
    begin = np.repeat(first[:-1], rows) + CHAIN * (np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows))
    at = begin[:, None] + np.arange(CHAIN)
    at[at >= np.repeat(first[1:], rows)[:, None]] = -1
    before, after = np.roll(word, 1), np.roll(word, -1)
    held = first[:-1][count > 0], first[1:][count > 0] - 1
    before[held[0]] = after[held[1]] = words - 1
    return at, np.stack([word, before + words, after + 2 * words], axis=1)


def marginals(
    emit: np.ndarray, move: np.ndarray, real: np.ndarray, enter: np.ndarray | float = 1.0, leave: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over pieces of chains of two tags: each place's
    probability of the toxic tag, and the expected number of each pair of
    neighbouring tags.  ``emit`` is the toxic tag's log weight, ``real`` marks
    places that have a token, and ``enter`` and ``leave`` are the messages from
    the pieces before and after."""
    odds, step = np.exp(np.clip(emit, -30, 30)), np.exp(move)
    length = emit.shape[1]
    ahead, back = np.zeros((length, 2, len(emit))), np.ones((length, 2, len(emit))) * leave
    weight = np.stack([np.ones_like(odds.T), odds.T], axis=1)
    ahead[0] = weight[0] * enter
    ahead[0] /= ahead[0].sum(0)
    for t in range(1, length):
        a = (step.T @ ahead[t - 1]) * weight[t]
        ahead[t] = a / a.sum(0)
    for t in range(length - 2, -1, -1):
        b = step @ (back[t + 1] * weight[t + 1])
        back[t] = np.where(real[:, t + 1], b / b.sum(0), 0.5)
    both = ahead * back
    toxic = (both[:, 1] / both.sum(1)).T
    pairs = ahead[:-1, :, None] * step[None, :, :, None] * (back * weight)[1:, None]
    pairs = pairs / pairs.sum((1, 2), keepdims=True) * real.T[1:, None, None]
    return toxic, pairs.sum((0, 3))


def messages(emit: np.ndarray, move: np.ndarray, real: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each piece hears from the pieces before and after it in its document.

    ``number`` counts a document's pieces from 0.  A piece acts on a message as a
    matrix, so messages pass over whole pieces, those of all documents at once."""
    odds, step = np.exp(np.clip(emit, -30, 30)), np.exp(move)
    through = np.zeros((len(emit), 2, 2))
    through[:, 0, 0], through[:, 1, 1] = 1, odds[:, 0]
    for t in range(1, emit.shape[1]):
        further = through @ step
        further[:, :, 1] *= odds[:, t, None]
        through = np.where(real[:, t, None, None], further / further.sum((1, 2), keepdims=True), through)
    enter, leave = np.ones((len(emit), 2)), np.ones((len(emit), 2))
    order = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[order], np.arange(number.max(initial=0) + 2))
    later = [order[a:b] for a, b in zip(cuts[1:], cuts[2:])]
    for at in later:
        heard = np.einsum("ri,rij->rj", enter[at - 1], through[at - 1]) @ step
        enter[at] = heard / heard.sum(1, keepdims=True)
    for at in reversed(later):
        heard = np.einsum("rij,rj->ri", through[at], leave[at]) @ step.T
        leave[at - 1] = heard / heard.sum(1, keepdims=True)
    return enter.T, leave.T


def fit(documents: list[np.ndarray], toxic: np.ndarray, steps: int = 300, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights of the field, and of the scale from marginals to documents,
    learned from token hashes of documents and their 0/1 labels."""
    first = np.concatenate(([0], np.cumsum([len(d) for d in documents]))).astype(np.int64)
    keys, word = np.unique(np.concatenate([*documents, np.zeros(0, np.uint32)]), return_inverse=True)
    words = len(keys) + 1  # the last stands for no neighbour and weighs nothing
    w = {"word": np.zeros(3 * words), "bias": np.full(1, -4.0), "move": np.zeros((2, 2)), "scale": np.array([1.0, 0.0])}
    if not len(keys):
        return _table(w, keys)
    vocabulary = toxic_vocabulary([word[a:b] for a, b in zip(first, first[1:])], toxic, words)
    tag = np.isin(word, vocabulary) & np.repeat(toxic.astype(bool), np.diff(first))
    at, features = chains(word, first, words)
    rng = np.random.default_rng(seed)
    # A word's own weight is nearly free; what its neighbours add needs more evidence.
    cost = np.repeat([1e-6, 3e-4, 3e-4], words)
    tagged = ((at >= 0) & tag[at]).any(1)
    plain = np.flatnonzero(~tagged)
    use = np.concatenate([np.flatnonzero(tagged), rng.permutation(plain)[: max(4000, 4 * tagged.sum())]])
    learner = Adam({k: w[k] for k in ("word", "bias", "move")}, 0.1)
    batches = -(-len(use) // 1024) or 1
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(rng.permutation(use), batches):
            if not len(batch):
                continue
            real, x = at[batch] >= 0, features[at[batch]]
            y = tag[at[batch]] & real
            emit = np.where(real, w["word"][x].sum(-1) + w["bias"], 0)
            p, pairs = marginals(emit, w["move"], real)
            error = (p - y) * real
            seen = np.zeros((2, 2))
            np.add.at(seen, (y[:, :-1].astype(int), y[:, 1:].astype(int)), real[:, 1:])
            slope = np.bincount(x.ravel(), np.repeat(error.ravel(), 3), minlength=3 * words)
            slope[words - 1 :: words] = 0
            learner.step({"word": slope / len(batch) + cost * w["word"], "bias": np.array([error.sum()]) / len(batch),
                          "move": (pairs - seen) / len(batch) + 1e-3 * w["move"]})
    strongest = _strongest(w, word, first)[1]
    scale = Adam({"scale": w["scale"]}, 0.05)
    for _ in range(400):
        error = sigmoid(strongest * w["scale"][0] + w["scale"][1]) - toxic
        scale.step({"scale": np.array([(error * strongest).mean() + 0.001 * (w["scale"][0] - 1), error.mean()])})
    return _table(w, keys)


def _table(w: dict[str, np.ndarray], keys: np.ndarray) -> dict[str, np.ndarray]:
    """Weights by slot of the words' hashes.  Where words share a slot, the one
    with the largest weights has it; others, like unknown words, weigh nothing."""
    weights = w["word"].reshape(3, -1)[:, : len(keys)]
    order = np.argsort(np.abs(weights).sum(0), kind="stable")
    slot, held, table = keys[order] % SLOTS, np.zeros(SLOTS, np.uint32), np.zeros((3, SLOTS + 1), np.float32)
    held[slot], table[:, slot] = keys[order], weights[:, order]
    return w | {"word": table.ravel(), "held": held}


def _slots(w: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    slot = (hashes % SLOTS).astype(np.int64)
    return np.where(w["held"][slot] == hashes, slot, SLOTS)


def _strongest(w: dict[str, np.ndarray], word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's toxic marginal, and the log odds of each row's highest one."""
    at, features = chains(word, first, len(w["word"]) // 3)
    p, highest, real = np.zeros(len(word)), np.full(len(first) - 1, 1e-6), at >= 0
    if len(at):
        emit = np.where(real, w["word"][features].sum(-1)[at] + w["bias"], 0)
        rows = -(-np.diff(first) // CHAIN)
        enter, leave = messages(emit, w["move"], real, np.arange(len(at)) - np.repeat(np.cumsum(rows) - rows, rows))
        for part in np.array_split(np.arange(len(at)), -(-len(at) // 8192)):
            found = marginals(emit[part], w["move"], real[part], enter[:, part], leave[:, part])[0]
            p[at[part][real[part]]] = found[real[part]]
    some = np.diff(first) > 0
    if some.any():
        highest[some] = np.clip(np.maximum.reduceat(p, first[:-1][some]), 1e-6, 1 - 1e-6)
    return p, np.log(highest / (1 - highest))


def learn(sample: DataFrame) -> dict[str, np.ndarray]:
    """Fit the field to a bounded labelled sample.  Equal texts count once."""
    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("_text"))
            hashes, _, _, first = tokens(data, offsets)
            packed = [hashes[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(packed, pa.binary())], ["_label", "_tokens"])

    texts = sample.where(F.octet_length("_text") <= LONGEST_LABELLED).select("_text", "_label")
    rows = texts.mapInArrow(tokenised, "_label int, _tokens binary").distinct().collect()
    rows.sort(key=lambda r: (r["_label"], bytes(r["_tokens"])))
    return fit([np.frombuffer(r["_tokens"], np.uint32) for r in rows], np.array([r["_label"] for r in rows], float))


def score_toxicity(docs: DataFrame, text: str, weights: dict[str, np.ndarray], least: float = 0.5) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``spans``, the character ranges
    of the tokens whose toxic marginal is ``least`` or more; columns of these
    names are replaced.  A null text counts as empty; texts without tokens
    get the lowest score."""
    rest = docs.drop("score", "spans")
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*rest.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            for part in row_slices(offsets):
                own = offsets[part.start : part.stop + 1] - offsets[part.start]
                raw = data[offsets[part.start] : offsets[part.stop]]
                hashes, starts, ends, first = tokens(raw, own)
                p, strongest = _strongest(weights, _slots(weights, hashes), first)
                hit = np.flatnonzero(p >= least)
                of = np.searchsorted(first, hit, side="right") - 1
                chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
                spans = pa.StructArray.from_arrays(
                    [pa.array(chars[starts[hit]] - chars[own[of]]), pa.array(chars[ends[hit]] - chars[own[of]])], ["start", "end"]
                )
                per = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(own) - 1))))
                score = sigmoid(strongest * weights["scale"][0] + weights["scale"][1])
                yield pa.RecordBatch.from_arrays(
                    [*(c[part] for c in batch.columns), pa.array(score), pa.ListArray.from_arrays(pa.array(per, pa.int32()), spans)],
                    [*batch.schema.names, "score", "spans"],
                )

    return rest.mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with whether it was held out and how
    many tokens offend."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    weights = learn(labelled_sample(docs, labels, "doc_id", "text", "toxic", fold(F.col("doc_id"), 4) != 2, MOST_LABELLED))
    return score_toxicity(docs, "text", weights).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("spans").alias("n_toxic_tokens"),
    )
