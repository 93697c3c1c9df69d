"""Passages that different documents share, from sparse suffix arrays.

Only suffixes at *anchors* are retained: word positions where the hash of the
next few words is the smallest among its neighbours.  The content alone selects
them, so a shared passage has the same anchors everywhere, the first of them
near its start.  The suffixes are sorted, neighbours are compared, and matches
are extended to the left and to the right of the anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.llm.exchange import LAST, SENT, answer_bits, by_block, deal, sent, tell_repeated
from relink.llm.text import WordHasher, mix64, pack, pack_sorted, row_slices, run_starts, text_bytes, unpack, unpack_sorted, word_spans

ANCHOR = 8  # words whose hash selects anchors
REACH = 8  # words between a passage's start and its first anchor, at most
FOUND = "_id long, _from long, _to long, _first long"


class _Suffixes:
    """The anchors of one chunk of documents whose suffixes have at least
    ``core`` words, computed alike in each pass."""

    def __init__(self, table: pa.Table, core: int, blocks: int):
        data, offsets = text_bytes(table.column("_text"))
        hasher, ids = WordHasher(31), table.column("_id").to_numpy()
        words, hashes, at, owner, start, reach = [], [], [], [], [], []
        total = 0
        for part in row_slices(offsets):
            raw, own = data[offsets[part.start] : offsets[part.stop]], offsets[part.start : part.stop + 1] - offsets[part.start]
            begins, ends, first = word_spans(raw, own)
            found = hasher.words(raw, begins, ends)
            n = len(found)
            anchor, lefts = np.zeros(n, bool), np.zeros((n, 2), np.uint8)
            if n >= ANCHOR + REACH:
                few = hasher.runs(found, ANCHOR)
                groups = np.lib.stride_tricks.sliding_window_view(few, REACH + 1)
                inside = np.flatnonzero(run_starts(first, ANCHOR + REACH)[: len(groups)])
                smallest = groups[inside].argmin(1)
                anchor[inside + smallest] = True
                # The passages that an anchor stands for start next to each other.
                lefts[(inside + smallest)[::-1], 0] = smallest[::-1]
                lefts[inside + smallest, 1] = smallest
            chosen = np.flatnonzero(anchor & run_starts(first, core))
            if len(chosen):
                hashes.append(hasher.runs(found, core)[chosen])
                row = np.searchsorted(first, chosen, side="right") - 1
                at.append(chosen + total)
                reach.append(lefts[chosen])
                owner.append(ids[part][row])
                start.append(np.stack([first[row], first[row + 1]], axis=1) + total)
            words.append(found)
            total += n
        join = lambda parts, kind, *shape: np.concatenate([*parts, np.zeros((0, *shape), kind)])
        self.words, self.hashes = join(words, np.uint64), join(hashes, np.uint64)
        self.at, self.owner, self.row = join(at, np.int64), join(owner, np.int64), join(start, np.int64, 2)
        self.reach = join(reach, np.uint8, 2)  # most and fewest words from a passage's start to the anchor
        self.core, self.blocks = core, blocks

    def cores(self) -> list[tuple[int, bytes]]:
        return [(b, pack_sorted(self.hashes[p])) for b, p in by_block(self.hashes, self.blocks)]

    def around(self, places: np.ndarray) -> np.ndarray:
        """32-bit hashes of the words before (nearest first) and after each
        suffix's core; where the document ends, values that match nothing."""
        steps = np.concatenate([-1 - np.arange(REACH), self.core + np.arange(REACH)])
        near = self.at[places][:, None] + steps
        real = (near >= self.row[places][:, :1]) & (near < self.row[places][:, 1:])
        nothing = mix64(self.owner[places].astype(np.uint64)[:, None] * np.uint64(64) + np.arange(2 * REACH, dtype=np.uint64))
        return (np.where(real, self.words[np.clip(near, 0, len(self.words) - 1)], nothing) >> np.uint64(32)).astype(np.uint32)

    def repeated(self, replies: dict[int, bytes]) -> list[tuple[int, bytes]]:
        """Suffixes whose core occurs more than once, with the words around it."""
        out = []
        for b, places in by_block(self.hashes, self.blocks):
            places = places[answer_bits(replies[b], len(places))]
            if len(places):
                parts = [pack_sorted(self.hashes[places]), pack(self.owner[places]),
                         pack(self.at[places] - self.row[places][:, 0]), pack(self.around(places).ravel()),
                         pack(self.reach[places].ravel())]
                out.append((b, np.array([len(p) for p in parts], np.int64).tobytes() + b"".join(parts)))
        return out


def match_suffixes(core: np.ndarray, owner: np.ndarray, at: np.ndarray, around: np.ndarray, reach: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of words that suffixes share, ``length`` core words among them,
    with suffixes of other documents: the suffix, where the stretch starts and
    ends, and the smallest key among the documents that hold its passages.

    A passage starts ``reach`` words (most and fewest) to the left of its
    anchor.  For each number of words, the suffixes that start there are
    sorted, and neighbours that agree to full length match."""
    first, hit = np.zeros((REACH + 3, len(core)), np.int64), np.zeros((REACH + 3, len(core)), bool)
    for left in range(REACH + 1):
        some = np.flatnonzero((reach[:, 1] <= left) & (left <= reach[:, 0]))
        if not len(some):
            continue
        prefix = core[some]
        for column in (*range(left), *range(REACH, 2 * REACH - left)):
            prefix = mix64(prefix * np.uint64(31) + around[some, column].astype(np.uint64) + np.uint64(column))
        order = np.lexsort((owner[some], prefix))
        ordered, held = prefix[order], owner[some][order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        group, begin = np.cumsum(new) - 1, np.flatnonzero(new)
        end = np.concatenate((begin[1:], [len(order)])) - 1
        first[left + 1, some[order]] = held[begin][group]
        hit[left + 1, some[order]] = (held[begin] != held[end])[group]
    # Passages next to each other with the same smallest key are one stretch.
    joined = hit[1:] & hit[:-1] & (first[1:] == first[:-1])
    row, lowest = np.nonzero((hit[1:-1] & ~joined[:-1]).T)
    _, highest = np.nonzero((hit[1:-1] & ~joined[1:]).T)
    return row, at[row] - highest, at[row] + length + REACH - lowest, first[lowest + 1, row]


def shared_passages(docs: DataFrame, key: str, text: str, least: int = 50) -> DataFrame:
    """One row for each stretch of words of a document that consists of passages
    of ``least`` words, each also found in another document, and all with the
    same first document.  Stretches with different ones can overlap.

    Columns: the key, ``from_word`` (counted from 0), ``to_word`` (exclusive) and
    ``first_id``, the smallest key among documents that hold its passages; a
    stretch can go from all documents but that one, and no text is lost.  Keys are integers; a
    null key counts as the largest.  Words are compared as they are, by
    hashes.  Documents without such a passage, or without text, have no row."""
    if least < ANCHOR + 2 * REACH:
        raise ValueError(f"least must be {ANCHOR + 2 * REACH} or more")
    core = least - REACH
    dealt, blocks, _ = deal(docs, key, text)

    def send(chunk: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return sent(chunk[0].as_py(), _Suffixes(table, core, blocks).cores())

    def send_repeated(chunk, table, told):
        replies = dict(zip(told.column("_block").to_pylist(), told.column("_sent").to_pylist()))
        return sent(chunk[0].as_py(), _Suffixes(table, core, blocks).repeated(replies) if replies else [])

    def match(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parts = []
        for packed in table.column("_sent").to_pylist():
            ends = np.concatenate(([0], np.cumsum(np.frombuffer(packed, np.int64, 5)))) + 40
            kinds = (np.uint64, np.int64, np.int64, np.uint32, np.uint8)
            parts.append([(unpack_sorted if i == 0 else unpack)(packed[a:b], k) for i, (a, b, k) in enumerate(zip(ends, ends[1:], kinds))])
        hashes, owner, at, around, reach = (np.concatenate(c) for c in zip(*parts))
        row, begin, end, first = match_suffixes(hashes, owner, at, around.reshape(-1, 2 * REACH), reach.reshape(-1, 2), core)
        return pa.table({"_id": owner[row], "_from": begin, "_to": end, "_first": first})

    chunks = dealt.groupBy("_chunk")
    several = chunks.applyInArrow(send, SENT).groupBy("_block").applyInArrow(tell_repeated, SENT)
    found = chunks.cogroup(several.groupBy("_chunk")).applyInArrow(send_repeated, SENT).groupBy("_block").applyInArrow(match, FOUND)
    # Stretches that touch are joined; a document has few of them for its length.
    before = Window.partitionBy("_id", "_first").orderBy("_from", "_to")
    reached = F.max("_to").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("_from") <= reached, 0).otherwise(1)
    joined = found.withColumn("_new", begins).withColumn("_stretch", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("_id", "_first", "_stretch").agg(F.min("_from").alias("from_word"), F.max("_to").alias("to_word")).select(
        F.nullif("_id", F.lit(LAST)).alias(key), "from_word", "to_word", F.nullif("_first", F.lit(LAST)).alias("first_id")
    )


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return shared_passages(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text")
