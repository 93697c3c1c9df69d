"""Near-duplicate documents by the word pairs they share.

Each document's set of shingles is sampled by MinHash.  Bands of samples bring
similar documents together, and an odd sketch tells which of those are worth
reading: every sample flips one bit, so samples that two documents share
cancel out, and the number of bits that differ estimates how many don't.
Candidates that pass are compared shingle by shingle.

Not all pairs of a band are compared, only as many as it takes to connect its
documents: first each with the member of its band that has most in common with
others, then those that are still in different groups with one another.

Where many are left, as in a large family of texts just too different to be
linked, the last step compares only what sets them apart.  Leave out what most
of the family has, and two similar sets that don't both resemble the rest must
share much of what remains, while others share next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.llm.text import lowered, mix64, numbered, row_slices, text_bytes
from relink.operators.components import component_roots
from relink.session import fresh_work_dir, reliable_checkpoint

BANDS, BAND_SAMPLES = 32, 4  # a pair of similarity 0.8 shares no band with probability 5e-8
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
FEW = 16  # members of a band that are compared with one another directly

_ODD = np.random.default_rng(83).integers(1, 2**63, (2, SAMPLES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, length: int) -> set[bytes]:
    """The distinct runs of ``length`` words of lower-cased text; all words
    where there are fewer, none where there is no word."""
    words = text.split()
    if not words:
        return set()
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - length + 1)
    return {joined[a:b] for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())}


def samples(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash samples of sets that lie end to end: one row a set."""
    return np.stack([np.minimum.reduceat(hashes * a + b, starts) for a, b in _ODD.T], 1)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each band of each row of samples."""
    each = mix64(found + np.arange(SAMPLES, dtype=np.uint64)).reshape(-1, BANDS, BAND_SAMPLES)
    key = np.zeros(each.shape[:2], np.uint64)
    for k in range(BAND_SAMPLES):
        key = mix64(key ^ each[:, :, k])
    return key


def odd_sketches(found: np.ndarray) -> np.ndarray:
    """Parity bitmaps of rows of samples, as 64-bit words."""
    bit = mix64(found ^ _ODD[0]) % np.uint64(SKETCH_BITS)
    at = bit.astype(np.int64) + SKETCH_BITS * np.arange(len(found))[:, None]
    odd = np.bincount(at.ravel(), minlength=SKETCH_BITS * len(found)) % 2
    return np.packbits(odd.astype(bool).reshape(-1, SKETCH_BITS), axis=1).view(np.uint64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of a pair of ``similarity`` differ at most,
    five standard deviations of its samples allowed for."""
    apart = min(1.0, 1 - similarity + 5 * sqrt(similarity * (1 - similarity) / SAMPLES))
    return int(SKETCH_BITS / 2 * (1 - exp(-4 * SAMPLES * apart / SKETCH_BITS))) + 1


def marked(rows: DataFrame, row: str, key: str, text: str, length: int) -> DataFrame:
    """For every document the size of its set, a digest of the set, its band
    keys and its odd sketch (these three null for an empty set)."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("_text"))
            for part in row_slices(offsets, 1 << 20):
                sizes, digests, hashes = [], [], []
                for a, b in zip(offsets[part], offsets[part.start + 1 : part.stop + 1]):
                    found = shingles(lowered(data[a:b]).tobytes(), length)
                    sizes.append(len(found))
                    if found:
                        hashes.append(np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))))
                    digests.append(xxhash.xxh3_128_digest(hashes[-1].tobytes()) if found else None)
                sizes = np.array(sizes)
                bands, sketches = [None] * len(sizes), [None] * len(sizes)
                if hashes:
                    held = sizes[sizes > 0]
                    found = samples(np.concatenate(hashes), np.cumsum(held) - held)
                    for i, b, s in zip(np.flatnonzero(sizes), band_keys(found).view(np.int64), odd_sketches(found).view(np.int64)):
                        bands[i], sketches[i] = b, s
                yield pa.RecordBatch.from_arrays([
                    batch.column("_row")[part], batch.column("_id")[part], pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                ], ["_row", "_id", "n", "digest", "bands", "sketch"])

    source = rows.select(F.col(row).alias("_row"), F.col(key).alias("_id"), F.col(text).alias("_text"))
    row_type, id_type = (source.schema[c].dataType.simpleString() for c in ("_row", "_id"))
    return source.mapInArrow(
        computed, f"_row {row_type}, _id {id_type}, n long, digest binary, bands array<long>, sketch array<long>"
    )


def may_be_similar(one: str, other: str, percent: int) -> Column:
    """Whether sizes and sketches of two sets leave ``percent`` in common possible."""
    bits = sum(
        (F.bit_count(F.col(f"{one}.sketch")[i].bitwiseXOR(F.col(f"{other}.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0)
    )
    sizes = F.least(f"{one}.n", f"{other}.n") * 100 >= F.greatest(f"{one}.n", f"{other}.n") * percent
    return sizes & (bits <= most_differing_bits(percent / 100))


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of nodes ``a, b`` with their texts ``_one, _other``."""
    # Only texts that some pair needs; where they are few, the joins carry no text through a shuffle.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = reliable_checkpoint(texts.join(ends, "node"))
    read = lambda name, out: texts.select(F.col("node").alias(name), F.col("text").cast("binary").alias(out))
    return pairs.join(read("b", "_other"), "b").join(read("a", "_one"), "a").select(*pairs.columns, "_one", "_other")


def similar(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose whole sets have ``percent`` in common."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, set()
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("_one"), batch.column("_other")):
                if one != last:
                    last, held = one, shingles(lowered(np.frombuffer(one.as_py(), np.uint8)).tobytes(), length)
                found = shingles(lowered(np.frombuffer(other.as_py(), np.uint8)).tobytes(), length)
                both = len(held & found)
                keep.append(100 * both >= percent * (len(held) + len(found) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_texts(pairs, texts).mapInArrow(checked, pairs.select("a", "b").schema)


def differences(pairs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``pairs`` of nodes ``a, b`` with the size ``n`` of b's set and ``apart``,
    hashes of the shingles that only one of both has."""

    def hashed(text: pa.Scalar) -> np.ndarray:
        found = shingles(lowered(np.frombuffer(text.as_py(), np.uint8)).tobytes(), length)
        return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            sizes, apart = [], []
            for one, other in zip(batch.column("_one"), batch.column("_other")):
                if one != last:
                    last, held = one, hashed(one)
                found = hashed(other)
                sizes.append(len(found))
                apart.append(np.setxor1d(held, found, True))
            found = [pa.array(sizes, pa.int64()), pa.array(apart, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *found], [*names, "n", "apart"])

    names = pairs.columns
    schema = pairs.withColumns({"n": F.lit(0).cast("long"), "apart": F.array().cast("array<long>")}).schema
    return with_texts(pairs, texts).mapInArrow(compared, schema)


def recentred(sets: DataFrame) -> DataFrame:
    """Differences from a family's node ``a`` turned into those from what most of
    its members have, rare ones first, in one order for the whole family."""

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = []
            for found, often, usual in zip(*map(batch.column, ["apart", "often", "usual"])):
                found, often, usual = (x.values.to_numpy(zero_copy_only=False) for x in (found, often, usual))
                found = np.setxor1d(found, often[usual.astype(bool)], True)
                _, at, rank = np.intersect1d(found, often, True, True)
                place = np.full(len(found), -1)
                place[at] = rank
                apart.append(found[np.lexsort((found, place))])
            yield batch.select(names).set_column(names.index("apart"), "apart", pa.array(apart, pa.list_(pa.int64())))

    names = sets.columns
    sizes = sets.groupBy("a").agg(F.count(F.lit(1)).alias("members")).alias("s")
    counts = sets.select("a", F.explode("apart").alias("shingle")).groupBy("a", "shingle").agg(F.count(F.lit(1)).alias("have"))
    # At most 100 times as many as a member has on average.
    often = (F.col("have") > 1) & (F.col("have") * 100 > F.col("members"))
    common = counts.alias("c").join(sizes, (F.col("c.a") == F.col("s.a")) & often)
    rare = F.least("have", F.col("members") - F.col("have"))
    common = common.groupBy("c.a").agg(F.array_sort(F.collect_list(
        F.struct(rare.alias("rare"), "shingle", (F.col("have") * 2 > F.col("members")).alias("usual"))
    )).alias("common")).select("a", F.col("common.shingle").alias("often"), F.col("common.usual").alias("usual"))
    return sets.join(common, "a", "left").withColumns({
        "often": F.coalesce("often", F.array().cast("array<long>")), "usual": F.coalesce("usual", F.array().cast("array<boolean>")),
    }).mapInArrow(turned, sets.schema)


def across_families(members: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that connect the groups of each family as links between all
    its similar pairs would, and few that aren't similar.

    ``members``: ``a, b, root``, where b is a node, root its group so far, and a
    the node that its family is known by.

    Let D(X) be the shingles that only one of X and the family's usual set has,
    and excess(X) = (100 + percent) |D(X)| - (100 - percent) |X|.  Then X and Y
    are similar exactly if 2 (100 + percent) |D(X) & D(Y)| >= excess(X) + excess(Y).
    So the member with the least excess is similar to all whose excess is at most
    the negative of its own.  These *inner* members need no other pair among
    them; every other similar pair shares a shingle of D, and the first one that
    it shares, in an order common to all, leaves enough others after it."""
    weight = 2 * (100 + percent)
    sets = recentred(reliable_checkpoint(differences(members, texts, length)))
    sets = reliable_checkpoint(sets.select("a", F.col("b").alias("node"), "root", "apart", (
        F.size("apart") * (100 + percent) - F.col("n") * (100 - percent)
    ).alias("excess")))
    least = sets.groupBy("a").agg(F.min(F.struct("excess", "node", "root")).alias("least"))
    sets = sets.join(least, "a").withColumn("inner", F.col("excess") <= -F.col("least.excess"))
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    to_least = sets.where("inner and root <> least.root").select(*pair("node", "least.node"))

    left = F.size("apart") - F.col("at")  # shingles from this one on
    listed = sets.select("*", F.posexplode("apart").alias("at", "shingle")).select(
        "a", "shingle", "node", "root", "excess", "inner", "least", (left * weight).alias("left")
    )
    outer_excess = F.greatest(F.col("least.excess"), 1 - F.col("least.excess"))  # no outer member has less
    x = reliable_checkpoint(listed.where(F.col("left") >= F.col("excess") + outer_excess)).alias("x")
    y = reliable_checkpoint(listed.where(~F.col("inner") & (F.col("left") >= F.col("excess") + F.col("least.excess")))).alias("y")
    enough = F.least("x.left", "y.left") >= F.col("x.excess") + F.col("y.excess")
    same = (F.col("x.a") == F.col("y.a")) & (F.col("x.shingle") == F.col("y.shingle"))
    sharing = x.join(y, same & (F.col("x.root") != F.col("y.root")) & enough).select(*pair("x.node", "y.node"))
    return to_least.unionByName(sharing).distinct()


def links(sets: DataFrame, rows: DataFrame, row: str, text: str, length: int, percent: int) -> DataFrame:
    """``node, root`` of distinct ``sets`` (``node, n, bands, sketch``), grouped as
    links between all similar pairs would group them."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    several = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = reliable_checkpoint(banded.join(several, "band"))
    reach = reliable_checkpoint(shared.groupBy("node").agg(F.sum("members").alias("reach")))
    read = reliable_checkpoint(rows.select(F.col(row).alias("node"), F.col(text).alias("text")).join(reach.select("node"), "node"))
    known = sets.select("node", "n", "sketch", "bands")

    # A set that shares bands with many is the likeliest to be similar to each of them.
    centres = shared.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("centre"))
    pairs = shared.join(centres, "band").where("node <> centre").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")
    ).distinct()
    near = pairs.join(known.alias("x"), F.col("a") == F.col("x.node")).join(known.alias("y"), F.col("b") == F.col("y.node"))
    near = reliable_checkpoint(near.where(may_be_similar("x", "y", percent)).select("a", "b"))
    found = reliable_checkpoint(similar(near, read, length, percent))
    roots = component_roots(found)

    # What the centres left apart is compared across the groups of each band.
    grouped = shared.join(roots, "node", "left").select("band", "members", "node", F.coalesce("root", "node").alias("root"))
    split = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    grouped = reliable_checkpoint(grouped.where("members > 2").join(split, "band"))
    open_sets = reliable_checkpoint(grouped.where(F.col("members") <= FEW).join(known, "node"))
    x, y = open_sets.alias("x"), open_sets.alias("y")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.root") < F.col("y.root"))
    once = F.col("x.band") == F.array_min(F.array_intersect("x.bands", "y.bands"))
    across = x.join(y, apart & may_be_similar("x", "y", percent) & once).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    )
    families = grouped.where(F.col("members") > FEW).join(centres, "band").select(F.col("centre").alias("a"), F.col("node").alias("b"), "root")
    families = reliable_checkpoint(families.distinct())
    if not families.isEmpty():
        across = across.unionByName(across_families(families, read, length, percent)).distinct()
    across = reliable_checkpoint(across.join(near, ["a", "b"], "left_anti"))
    more = reliable_checkpoint(similar(across, read, length, percent))
    return roots if more.isEmpty() else component_roots(found.unionByName(more))


def shingle_groups(docs: DataFrame, key: str, text: str, length: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_shingles`` (the size of its
    set), ``component_id`` (the smallest key that links lead to, its own
    included) and ``kept``, true for one row of each group.

    Two documents are linked if at least ``percent`` of the shingles that either
    has are in both.  A null text counts as empty; a text without words has no
    shingles and is linked with nothing.  A group's kept row is one with the
    smallest key, null keys after all others.  Equal sets are compared once,
    however many documents have them."""
    spark = docs.sparkSession
    rows, row = numbered(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "shingles")
    path = f"{fresh_work_dir(spark, 'sketches')}/marks"
    marked(rows, row, "id", "text", length).write.parquet(path)
    marks = spark.read.parquet(path)
    first = F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row"))
    sets = reliable_checkpoint(marks.where("n > 0").groupBy("digest").agg(
        F.min(first).alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    ).withColumn("node", F.col("first.row")))
    roots = reliable_checkpoint(links(sets, rows, row, "text", length, percent))
    placed = sets.join(roots, "node", "left").select("digest", "first", F.coalesce("root", "node").alias("root"))
    keepers = placed.groupBy("root").agg(F.min("first").alias("keeper"))
    of_set = placed.join(keepers, "root").select("digest", "keeper")
    keeper = F.coalesce("keeper", first)
    return marks.join(of_set, "digest", "left").select(
        F.col("_id").alias(key), F.col("n").alias("n_shingles"), keeper["id"].alias("component_id"),
        (keeper["row"] == F.col("_row")).alias("kept"),
    )


def document_shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of documents that share most word pairs."""
    return shingle_groups(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text", length=2)
