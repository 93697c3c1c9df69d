"""Remove word sequences that an earlier document holds already.

A count-min sketch goes first.  Every chunk of documents sketches its windows,
blocks merge the chunks' sketches, and each chunk learns which of its windows
may occur more than once.  The sketch only ever counts too high, so no repeated
window is lost.  The second pass compares just those windows exactly, by
96-bit digests.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.llm.exchange import LAST, SENT, answer_bits, answers, by_block, deal, runs, sent
from relink.llm.text import WordHasher, pack, pack_sorted, text_bytes, unpack, unpack_sorted

CELLS = 1 << 22  # of each of the sketch's two rows in a block
_ROWS = (np.uint64(0), np.uint64(22))
_SIZE = np.dtype(np.uint32).itemsize


def _sketch(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each row of the sketch: the cells hit, whether several windows hit
    a cell, and each window's place among the cells."""
    out = []
    for shift in _ROWS:
        cells, place, count = np.unique(
            ((hashes >> shift) % np.uint64(CELLS)).astype(np.uint32), return_inverse=True, return_counts=True
        )
        out.append((cells, count > 1, place))
    return out


def _join(parts: list[bytes]) -> bytes:
    return np.array([len(p) for p in parts], np.uint32).tobytes() + b"".join(parts)


def _split(joined: bytes, n: int) -> list[bytes]:
    ends = np.concatenate(([0], np.cumsum(np.frombuffer(joined, np.uint32, n), dtype=np.int64))) + n * _SIZE
    return [joined[a:b] for a, b in zip(ends, ends[1:])]


def _merge_sketches(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Add up the chunks' sketches of one block and tell each chunk which of
    its cells were hit more than once in all."""
    counts = np.zeros((len(_ROWS), CELLS), np.uint8)
    cells = []
    for packed in table.column("_sent").to_pylist():
        cells.append([unpack_sorted(p, np.uint32) for p in _split(packed, len(_ROWS))])
        for row, hit in zip(counts, cells[-1]):
            row[hit >> 1] = np.minimum(row[hit >> 1] + 1 + (hit & 1), 2)
    flags = [np.concatenate([row[hit >> 1] > 1 for row, hit in zip(counts, c)]) for c in cells]
    return answers(key[0].as_py(), table.column("_chunk").to_pylist(), flags)


def _merge_digests(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Tell each chunk which of its digests a document with a smaller key, in
    another chunk, holds too."""
    sent_parts = [_split(p, 3) for p in table.column("_sent").to_pylist()]
    high = np.concatenate([unpack_sorted(p[0], np.uint64) for p in sent_parts])
    low = np.concatenate([unpack(p[1], np.uint32) for p in sent_parts])
    owner = np.concatenate([unpack(p[2], np.int64) for p in sent_parts])
    order = np.lexsort((owner, low, high))
    h, l = high[order], low[order]
    new = np.concatenate(([True], (h[1:] != h[:-1]) | (l[1:] != l[:-1])))
    smallest = owner[order][new][np.cumsum(new) - 1]
    earlier = np.zeros(len(order), bool)
    earlier[order] = smallest < owner[order]
    sizes = [len(unpack(p[1], np.uint32)) for p in sent_parts]
    return answers(key[0].as_py(), table.column("_chunk").to_pylist(), np.split(earlier, np.cumsum(sizes)[:-1]))


class _Chunk:
    """The windows of one chunk of documents, computed alike in each pass."""

    def __init__(self, table: pa.Table, length: int, blocks: int, exact: bool):
        hashers = [WordHasher(21), WordHasher(22)][: 1 + exact]
        self.hashes, whole, self.first = runs(table, length, *hashers)
        self.at, self.blocks = np.flatnonzero(whole), blocks
        self.high = self.hashes[0][self.at]
        self.owner = np.repeat(table.column("_id").to_numpy(), np.diff(self.first))[self.at]

    def sketches(self) -> list[tuple[int, bytes]]:
        return [
            (b, _join([pack_sorted(cells * np.uint32(2) + twice) for cells, twice, _ in _sketch(self.high[places])]))
            for b, places in by_block(self.high, self.blocks)
        ]

    def keep_repeated(self, replies: dict[int, bytes]) -> None:
        """Drop the windows that the merged sketch counts once."""
        maybe = np.zeros(len(self.at), bool)
        for b, places in by_block(self.high, self.blocks):
            rows = _sketch(self.high[places])
            bits = answer_bits(replies[b], sum(len(cells) for cells, _, _ in rows))
            first, second = rows
            maybe[places] = bits[: len(first[0])][first[2]] & bits[len(first[0]) :][second[2]]
        self.at, self.high, self.owner = self.at[maybe], self.high[maybe], self.owner[maybe]
        self.low = (self.hashes[1][self.at] >> np.uint64(32)).astype(np.uint32)

    def digests(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """By block: places of windows in order of digest and owner, and which
        of them begin a new digest."""
        out = []
        for b, places in by_block(self.high, self.blocks):
            places = places[np.lexsort((self.owner[places], self.low[places], self.high[places]))]
            h, l = self.high[places], self.low[places]
            out.append((b, places, np.concatenate(([True], (h[1:] != h[:-1]) | (l[1:] != l[:-1])))))
        return out

    def removed(self, replies: dict[int, bytes], length: int) -> np.ndarray:
        """For every word whether a window that an earlier document holds covers it."""
        change = np.zeros(self.first[-1] + 1, np.int32)
        for b, places, new in self.digests():
            group = np.cumsum(new) - 1
            smallest = self.owner[places][new][group]
            hit = self.at[places[answer_bits(replies[b], int(new.sum()))[group] | (smallest < self.owner[places])]]
            np.add.at(change, hit, 1)
            np.add.at(change, hit + length, -1)
        return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, key: str, text: str, length: int = 13) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by one space.

    A word goes if it lies in a window of ``length`` words that also starts in
    a document with a smaller key; windows are judged on the texts as given.
    Keys are integers; a null key comes after all others.  Rows of one key
    remove nothing from each other.  A null text has no words."""
    dealt, blocks, _ = deal(docs, key, text)

    def sketch(chunk: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return sent(chunk[0].as_py(), _Chunk(table, length, blocks, False).sketches())

    def replies(table: pa.Table, kind: int) -> dict[int, bytes]:
        return {b: s for b, s, k in zip(*(table.column(c).to_pylist() for c in ("_block", "_sent", "_kind"))) if k == kind}

    def digest(chunk, table, told):
        if not table.num_rows:
            return sent(0, [])
        c = _Chunk(table, length, blocks, True)
        c.keep_repeated(replies(told, 0))
        return sent(chunk[0].as_py(), [
            (b, _join([pack_sorted(c.high[p][new]), pack(c.low[p][new]), pack(c.owner[p][new])])) for b, p, new in c.digests()
        ])

    def clean(chunk, table, told):
        c = _Chunk(table, length, blocks, True)
        c.keep_repeated(replies(told, 0))
        gone = c.removed(replies(told, 1), length)
        data, offsets = text_bytes(table.column("_text"))
        kept = []
        for a, b, i, j in zip(offsets, offsets[1:], c.first, c.first[1:]):
            words = data[a:b].tobytes().split()
            kept.append(b" ".join(compress(words, ~gone[i:j]) if gone[i:j].any() else words))
        total = np.concatenate(([0], np.cumsum(gone)))
        return pa.table({
            "_id": table.column("_id"), "n_words": pa.array(np.diff(c.first)),
            "n_removed": pa.array(total[c.first[1:]] - total[c.first[:-1]]), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    chunks = dealt.groupBy("_chunk")
    maybe = chunks.applyInArrow(sketch, SENT).groupBy("_block").applyInArrow(_merge_sketches, SENT).withColumn("_kind", F.lit(0))
    earlier = chunks.cogroup(maybe.groupBy("_chunk")).applyInArrow(digest, SENT).groupBy("_block").applyInArrow(
        _merge_digests, SENT
    ).withColumn("_kind", F.lit(1))
    cleaned = chunks.cogroup(maybe.unionByName(earlier).groupBy("_chunk")).applyInArrow(
        clean, "_id long, n_words long, n_removed long, kept string"
    )
    return cleaned.select(F.nullif("_id", F.lit(LAST)).alias(key), "n_words", "n_removed", "kept")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document an earlier one holds, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeats(docs, "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
