"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded, a gated attention
layer learns from document labels alone how much each passage counts, and the
weighted sum of the encodings gives the document's score.  A page that is
clean but for one table of junk is thus judged by the passages that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relink.llm.text import WordHasher, fold, row_slices, text_bytes, word_spans
from relink.llm.training import Adam, labelled_sample, sigmoid

PASSAGE_BYTES = 512
MOST_PASSAGES = 256  # of one document in learning, evenly spaced; all are scored
WORD_BUCKETS = 64
MOST_LABELLED = 6000
HIDDEN, GATE = 32, 16

# Bytes by kind: letters, digits, white space and non-ASCII share a kind each,
# every ASCII punctuation mark and the control characters have their own.
_KIND = np.full(256, 4, np.int64)
_KIND[:32] = 5
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 3
_MARKS = [b for b in range(33, 127) if _KIND[b] == 4]
_KIND[_MARKS] = np.arange(6, 6 + len(_MARKS))
_KINDS = 6 + len(_MARKS)
FEATURES = _KINDS + WORD_BUCKETS + 5


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of all rows, and each row's first passage.

    Passages cover the whole text.  An empty text is one passage of zeros."""
    size = np.diff(offsets)
    count = np.maximum(1, -(-size // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(count)))
    n = int(first[-1])
    row = np.repeat(np.arange(len(size)), size)
    of_byte = first[row] + (np.arange(len(data)) - offsets[row]) // PASSAGE_BYTES
    kinds = np.bincount(of_byte * _KINDS + _KIND[data], minlength=n * _KINDS).reshape(n, _KINDS)
    starts, ends, _ = word_spans(data, offsets)
    words = WordHasher(7).words(data, starts, ends)
    at = of_byte[starts]
    buckets = np.bincount(
        at * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=n * WORD_BUCKETS
    ).reshape(n, WORD_BUCKETS)
    total = np.maximum(1, np.bincount(at, minlength=n))
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (at[1:] == at[:-1])
    order = np.lexsort((words, at))
    seen = np.zeros(len(words))
    seen[1:] = (words[order][1:] == words[order][:-1]) & (at[order][1:] == at[order][:-1])
    shape = np.stack(
        [
            np.bincount(at, again, minlength=n) / total,
            np.bincount(at[order], seen, minlength=n) / total,
            np.bincount(at, ends - starts, minlength=n) / total / 20,
            np.log1p(np.bincount(of_byte, minlength=n)) / 8,
            np.log1p(np.repeat(size, count)) / 12,
        ],
        axis=1,
    )
    length = np.maximum(1, kinds.sum(1, keepdims=True))
    return np.hstack([np.sqrt(kinds / length), np.sqrt(buckets / total[:, None]), shape]).astype(np.float32), first


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, gates, attention and score of each bag."""
    h = np.maximum(0, x @ w["encode"] + w["encode0"])
    t, s = np.tanh(h @ w["value"]), sigmoid(h @ w["gate"])
    e = (t * s) @ w["attend"]
    count = np.diff(first)
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, first[:-1]), count))
    a = e / np.repeat(np.add.reduceat(e, first[:-1]), count)
    z = np.add.reduceat(a[:, None] * h, first[:-1])
    return {"h": h, "t": t, "s": s, "a": a, "z": z, "score": sigmoid(z @ w["judge"] + w["judge0"])}


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over the bags."""
    f, count = _forward(w, x, first), np.diff(first)
    h, t, s, a = f["h"], f["t"], f["s"], f["a"]
    g = (f["score"] - y) / len(y)
    dz = np.repeat(g[:, None] * w["judge"], count, axis=0)
    da = (dz * h).sum(1)
    de = a * (da - np.repeat(np.add.reduceat(a * da, first[:-1]), count))
    dt = de[:, None] * w["attend"] * s * (1 - t * t)
    ds = de[:, None] * w["attend"] * t * s * (1 - s)
    dh = (a[:, None] * dz + dt @ w["value"].T + ds @ w["gate"].T) * (h > 0)
    return {
        "judge": g @ f["z"], "judge0": np.array([g.sum()]), "attend": de @ (t * s), "value": h.T @ dt,
        "gate": h.T @ ds, "encode": x.T @ dh, "encode0": dh.sum(0),
    }


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, seed: int = 1) -> dict[str, np.ndarray]:
    """Network weights learned from bags of passage features and their 0/1
    labels.  Without any bag, every document scores one half."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    w = {
        "encode": draw(FEATURES, HIDDEN), "encode0": np.zeros(HIDDEN), "value": draw(HIDDEN, GATE),
        "gate": draw(HIDDEN, GATE), "attend": draw(GATE), "judge": np.zeros(HIDDEN), "judge0": np.zeros(1),
    }
    learner = Adam(w, 0.01)
    for epoch in range(epochs):
        learner.rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for batch in np.array_split(rng.permutation(len(bags)), -(-len(bags) // 128) or 1):
            if len(batch):
                first = np.concatenate(([0], np.cumsum([len(bags[i]) for i in batch])))
                gradient = _gradient(w, np.concatenate([bags[i] for i in batch]), first, labels[batch])
                learner.step({k: g + 1e-4 * w[k] for k, g in gradient.items()})
    return {k: v.astype(np.float32) for k, v in w.items()}


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("_text"))
        packed = []
        for part in row_slices(offsets):
            x, first = encode_passages(data[offsets[part.start] : offsets[part.stop]],
                                       offsets[part.start : part.stop + 1] - offsets[part.start])
            packed += [x[np.linspace(a, b - 1, min(b - a, MOST_PASSAGES)).astype(int)].tobytes() for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("_key").cast(pa.string()), batch.column("_label"), pa.array(packed, pa.binary())],
            ["_key", "_label", "_bag"],
        )


def learn(sample: DataFrame) -> dict[str, np.ndarray]:
    """Fit the network to a bounded labelled sample, as made by
    :func:`relink.llm.training.labelled_sample`.

    Passages are encoded by the executors; the driver gets at most
    ``MOST_PASSAGES`` feature rows a document."""
    rows = sample.mapInArrow(_encoded, "_key string, _label int, _bag binary").collect()
    rows.sort(key=lambda r: (r["_key"], r["_label"], bytes(r["_bag"])))
    bags = [np.frombuffer(r["_bag"], np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r["_label"] for r in rows], float))


def score_quality(docs: DataFrame, text: str, weights: dict[str, np.ndarray], output: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text, from 0 to 1, in column
    ``output``; a column of that name is replaced.  A null text counts as
    empty, and an empty text is scored like any other."""
    rest = docs.drop(output)
    schema = T.StructType([*rest.schema.fields, T.StructField(output, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            scores = [np.zeros(0)]
            for part in row_slices(offsets):
                x, first = encode_passages(data[offsets[part.start] : offsets[part.stop]],
                                           offsets[part.start : part.stop + 1] - offsets[part.start])
                scores.append(_forward(weights, x, first)["score"].astype(float))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores), pa.float64())], [*batch.schema.names, output]
            )

    return rest.mapInArrow(scored, schema)


def fitted_to(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Weights learned from the labelled documents outside the held-out fold
    (a quarter of the ids)."""
    return learn(labelled_sample(docs, labels, "doc_id", "text", "quality", fold(F.col("doc_id"), 4) != 2, MOST_LABELLED))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with whether it was held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    weights = fitted_to(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, "text", weights).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
