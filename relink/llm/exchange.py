"""Compare runs of words between all documents without collecting them.

Documents are dealt to *chunks* of a few megabytes.  A chunk sends compact
facts about its runs, sorted and compressed, to *blocks*, each of which sees
all runs whose hash falls in its range; the block answers every chunk with one
bit a fact, in the order sent.  A run that a third of all documents hold is
thus one entry a chunk, and neither chunks nor blocks grow with the corpus:
there are more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relink.llm.text import WordHasher, numbered, row_slices, run_starts, text_bytes, total_bytes, unpack_sorted, word_spans

CHUNK_BYTES = 8 << 20
BLOCK_BYTES = 8 << 20  # of text, whose runs meet in one block
SENT = "_chunk int, _block int, _sent binary"
LAST = np.iinfo(np.int64).max  # stands for a null key: after all others


def deal(docs: DataFrame, key: str, text: str, *more: Column) -> tuple[DataFrame, int, int]:
    """``_chunk, _id, _text`` and ``more`` columns of all documents, and the
    numbers of blocks and chunks.  Rows are dealt one by one, whatever their
    keys, so that no chunk gets all rows of a frequent key."""
    docs, row = numbered(docs, "dealt")
    size = total_bytes(docs, text)
    chunks = size // CHUNK_BYTES + 1
    chunk = F.pmod(F.xxhash64(row), F.lit(chunks)).cast("int").alias("_chunk")
    source = docs.select(chunk, F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("_id"), F.col(text).alias("_text"), *more)
    return source, size // BLOCK_BYTES + 1, chunks


def runs(table: pa.Table, length: int, *hashers: WordHasher) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For every word of a chunk the hash of the run of ``length`` words that
    starts there (by each hasher), whether its document holds the whole run,
    and each document's first word."""
    data, offsets = text_bytes(table.column("_text"))
    hashed, whole, first = [[np.zeros(0, np.uint64)] for _ in hashers], [np.zeros(0, bool)], [np.zeros(1, np.int64)]
    for part in row_slices(offsets):
        raw, own = data[offsets[part.start] : offsets[part.stop]], offsets[part.start : part.stop + 1] - offsets[part.start]
        starts, ends, begin = word_spans(raw, own)
        for out, hasher in zip(hashed, hashers):
            found = hasher.runs(hasher.words(raw, starts, ends), length)
            out.append(np.concatenate([found, np.zeros(len(starts) - len(found), np.uint64)]))
        whole.append(run_starts(begin, length))
        first.append(begin[1:] + first[-1][-1])
    return [np.concatenate(h) for h in hashed], np.concatenate(whole), np.concatenate(first)


def by_block(hashes: np.ndarray, blocks: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each block and the places of its hashes, these in ascending order.  A
    block has one range of hashes, so that their differences are small."""
    order = np.argsort(hashes, kind="stable")
    block = (hashes[order] >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    cuts = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), order[cuts[b] : cuts[b + 1]]


def sent(chunk: int, parts: list[tuple[int, bytes]]) -> pa.Table:
    return pa.table({
        "_chunk": pa.array([chunk] * len(parts), pa.int32()), "_block": pa.array([b for b, _ in parts], pa.int32()),
        "_sent": pa.array([p for _, p in parts], pa.binary()),
    })


def answers(block: int, chunks: list[int], flags: list[np.ndarray]) -> pa.Table:
    """A block's answer to each chunk: one bit for each fact it sent."""
    return pa.table({
        "_chunk": pa.array(chunks, pa.int32()), "_block": pa.array([block] * len(chunks), pa.int32()),
        "_sent": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary()),
    })


def answer_bits(answer: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(answer, np.uint8), count=n).astype(bool)


def tell_repeated(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Tell each chunk which of the hashes it sent occur more than once in all."""
    hashes = [unpack_sorted(p, np.uint64) for p in table.column("_sent").to_pylist()]
    order = np.argsort(np.concatenate(hashes))
    ordered = np.concatenate(hashes)[order]
    same = np.concatenate(([False], ordered[1:] == ordered[:-1], [False]))
    several = np.zeros(len(order), bool)
    several[order] = same[:-1] | same[1:]
    return answers(key[0].as_py(), table.column("_chunk").to_pylist(), np.split(several, np.cumsum([len(h) for h in hashes])[:-1]))
