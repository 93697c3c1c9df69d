"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most four bits agree in at least
four of their eight bytes.  An inverted index over byte positions therefore
finds all such pairs: fingerprints are posted under triples of positional
bytes, chosen so that any four positions hold one of them; pairs that meet
have their equal bytes counted, and those that reach four are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.llm.text import lowered, numbered, text_bytes, with_keys
from relink.operators.components import component_roots
from relink.session import reliable_checkpoint

BYTES = 8
LEAST_EQUAL = 4
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
#: Byte positions under which a fingerprint is posted: whole groups, and two
#: positions of a group with one of the next.  Every four positions hold one.
TRIPLES = [t for g in _GROUPS for t in combinations(g, 3)] + [
    (*two, one) for i, g in enumerate(_GROUPS) for two in combinations(g, 2) for one in _GROUPS[(i + 1) % 3]
]
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of lower-cased text: each bit is 1 if it is set in over half of
    the shingles' hashes.  A text without words has fingerprint 0."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n
    )
    seen = np.bincount((hashes.view(np.uint8).reshape(n, BYTES) + 256 * np.arange(BYTES)).ravel(), minlength=256 * BYTES)
    set_bits = (seen.reshape(BYTES, 256) @ _BITS).ravel()
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``_id`` and ``_bits`` (the fingerprint as a long) of every document."""
    source = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("_text"))
            bits = np.array(
                [fingerprint(lowered(data[a:b]).tobytes(), shingle) for a, b in zip(offsets, offsets[1:])], np.uint64
            )
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(bits.view(np.int64))], ["_id", "_bits"])

    return source.mapInArrow(computed, f"_id {source.schema['_id'].dataType.simpleString()}, _bits long")


def _near(one: np.uint64, others: np.ndarray, most_bits: int) -> np.ndarray:
    """Which of ``others`` share enough positional bytes with ``one`` and
    differ from it in few enough bits."""
    differ = others ^ one
    near = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1) >= LEAST_EQUAL
    near[near] = np.bitwise_count(differ[near]) <= most_bits
    return near


def link_posting(bits: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect all near fingerprints of one posting list.

    A list of g fingerprints yields fewer than g links, not all pairs: a
    fingerprint found near another is looked at no more by the rest, but
    still finds its own neighbours."""
    links, left = [], bits
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _near(one, left, most_bits)
            if near.any():
                found = left[near]
                links += [(int(one), int(x)) for x in found]
                reached += list(found)
                left = left[~near]
    return links


def near_links(bits: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints ``_bits`` exactly as
    all pairs within ``most_bits`` would."""
    byte = lambda i: F.shiftrightunsigned("_bits", 8 * i).bitwiseAND(F.lit(255))
    posted = bits.select("_bits", F.explode(F.array(*[
        F.lit(n << 24) + F.shiftleft(byte(i), 16) + F.shiftleft(byte(j), 8) + byte(k)
        for n, (i, j, k) in enumerate(TRIPLES)
    ])).alias("_under"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_under, kept = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            under = np.concatenate([kept_under, batch.column("_under").to_numpy()])
            posted = np.concatenate([kept, batch.column("_bits").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(under, under[-1])) if len(under) else 0
            yield _links_of(under[:whole], posted[:whole], most_bits)
            kept_under, kept = under[whole:], posted[whole:]
        yield _links_of(kept_under, kept, most_bits)

    return posted.repartition("_under").sortWithinPartitions("_under").mapInArrow(linked, "a long, b long")


def _links_of(under: np.ndarray, bits: np.ndarray, most_bits: int) -> pa.RecordBatch:
    """Links of several whole posting lists that lie one after the other."""
    cuts = np.flatnonzero(np.diff(under, prepend=-1, append=-1))
    several = np.diff(cuts) > 1
    links = [
        link for a, b in zip(cuts[:-1][several], cuts[1:][several]) for link in link_posting(bits[a:b], most_bits)
    ]
    pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def near_copies(docs: DataFrame, key: str, text: str, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """One row for each row of ``docs``: its key, its ``fingerprint`` in hex and
    ``component_id``, the smallest key that links of at most ``most_bits``
    (0 to 4) differing bits lead to, its own included.

    A null text counts as empty; texts without words share fingerprint 0.
    Equal fingerprints are compared once, however many documents have them."""
    if not 0 <= most_bits <= BYTES - LEAST_EQUAL:
        raise ValueError(f"most_bits must be from 0 to {BYTES - LEAST_EQUAL}")
    prints = reliable_checkpoint(fingerprints(docs, key, text, shingle))
    roots = component_roots(near_links(prints.select("_bits").distinct(), most_bits))
    placed = prints.join(roots, prints["_bits"] == roots["node"], "left").select(
        "_id", "_bits", F.coalesce("root", "_bits").alias("_root")
    )
    smallest = placed.groupBy("_root").agg(F.min("_id").alias("component_id"))
    return placed.join(smallest, "_root").select(
        F.col("_id").alias(key), F.lower(F.lpad(F.hex("_bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, key: str, text: str, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """One row of each component, one with the smallest key (null after all
    others); columns as given."""
    rows, row = numbered(docs, "near")
    rows = rows.withColumn(row, F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col(row).alias("row")))
    kept = near_copies(rows, row, text, shingle, most_bits).select("component_id").distinct()
    return with_keys(rows, row, kept, "left_semi").drop(row)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text")
