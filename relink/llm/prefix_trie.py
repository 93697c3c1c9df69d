"""The trie of conversation prefixes: which conversations start alike, and what
computing their common turns once would save.

A turn's id is 16 bytes, so a conversation is a string of bytes.  Distinct
strings are dealt to tasks by range, and each task keeps its own in an adaptive
radix tree.  Only prefixes that span two ranges are added up afterwards; all
others are complete within their task.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.session import fresh_work_dir

TURN_BYTES = 16
RANGE_BYTES = 4 << 20  # of keys in one tree
ID_BITS = 10  # conversations whose ids agree above these bits are listed together
ENDS = "key binary, sizes array<int>, n long, low long, ends string"
NODES = (
    "id binary, parent binary, depth long, low long, parent_low long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends string, spans boolean"
)


class Branch:
    """A tree node: a compressed path of bytes, whose first byte leads to it,
    and children by their next byte.

    Up to 16 children lie in order beside their bytes; up to 48 are found
    through a table of 256 places; more fill a table of 256 children."""

    __slots__ = ("path", "value", "bytes", "kids")

    def __init__(self, path: bytes, value: int | None = None):
        self.path, self.value, self.bytes, self.kids = path, value, bytearray(), []

    def child(self, byte: int) -> Branch | None:
        if len(self.kids) == 256:
            return self.kids[byte]
        at = self.bytes[byte] - 1 if len(self.bytes) == 256 else self.bytes.find(byte)
        return self.kids[at] if at >= 0 else None

    def add(self, kid: Branch) -> None:
        byte = kid.path[0]
        if len(self.kids) == 48:
            self.kids = [self.child(b) for b in range(256)]
        if len(self.kids) == 256:
            self.kids[byte] = kid
            return
        if len(self.kids) == 16:
            places = bytearray(256)
            for place, b in enumerate(self.bytes, 1):
                places[b] = place
            self.bytes = places
        if len(self.kids) < 16:
            at = bisect(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.kids.insert(at, kid)
        else:
            self.kids.append(kid)
            self.bytes[byte] = len(self.kids)

    def split(self, at: int) -> None:
        """Keep the path's first ``at`` bytes and hand the rest to a new child."""
        rest = Branch(self.path[at:], self.value)
        rest.bytes, rest.kids = self.bytes, self.kids
        self.path, self.value, self.bytes, self.kids = self.path[:at], None, bytearray(), []
        self.add(rest)


def shared_bytes(one: bytes, other: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    n = min(len(one), len(other))
    differ = int.from_bytes(one[:n]) ^ int.from_bytes(other[:n])
    return n - (differ.bit_length() + 7) // 8


def insert(top: Branch, key: bytes, value: int) -> None:
    node, at = top, 0
    while True:
        if not key.startswith(node.path, at):
            node.split(shared_bytes(node.path, key[at : at + len(node.path)]))
        at += len(node.path)
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.add(Branch(key[at:], value))
            return
        node = below


class Subtree:
    """Running totals over what lies below a place in the tree."""

    __slots__ = ("n", "low", "first", "last", "children", "leaves", "tokens", "waiting")

    def __init__(self):
        self.n, self.low, self.first, self.last = 0, None, None, None
        self.children, self.leaves, self.tokens, self.waiting = 0, 0, 0, []

    def take(self, n: int, low: int, first: int, last: int) -> None:
        self.n += n
        self.low = low if self.low is None else min(self.low, low)
        self.first = first if self.first is None else min(self.first, first)
        self.last = last if self.last is None else max(self.last, last)

    def absorb(self, other: Subtree) -> None:
        self.take(other.n, other.low, other.first, other.last)
        self.children += other.children
        self.leaves += other.leaves
        self.tokens += other.tokens
        self.waiting += other.waiting


def range_nodes(found: list[dict], before: bytes | None, after: bytes | None) -> list[dict]:
    """The trie nodes of the distinct sequences ``found``, in order of key.

    ``before`` and ``after`` are the neighbouring ranges' nearest keys.  A node
    that a neighbour shares ``spans`` ranges: its numbers are this range's
    part.  Whatever exists once (a node's text, a child, a leaf) counts in
    the first range that holds it."""
    top = Branch(b"")
    for i, row in enumerate(found):
        insert(top, row["key"], i)
    shared_before = -1 if before is None else shared_bytes(before, found[0]["key"])
    shared_after = -1 if after is None else shared_bytes(found[-1]["key"], after)

    branches = [(top, 0, -1)]
    for at, (branch, start, _) in enumerate(branches):
        branches += [(kid, start + len(branch.path), at) for kid in branch.kids if kid]
    below, nodes = [Subtree() for _ in branches], []
    for at in range(len(branches) - 1, -1, -1):
        branch, start, up = branches[at]
        total, end, ends = below[at], start + len(branch.path), None
        if branch.value is not None:
            row = found[branch.value]
            total.take(row["n"], row["low"], branch.value, branch.value)
            ends = row["ends"]
        for depth in range(end // TURN_BYTES, start // TURN_BYTES - (up < 0), -1):
            here = depth * TURN_BYTES
            earlier = total.first == 0 and here <= shared_before
            later = total.last == len(found) - 1 and here <= shared_after
            size = found[total.first]["sizes"][depth - 1] if depth else 0
            total.tokens += (total.n - (not earlier)) * size
            total.leaves += not total.waiting and not later
            name = sha256(found[total.first]["key"][:here]).digest() if earlier or later else None
            for child in total.waiting:
                child["parent"], child["parent_low"] = name, total.low
            node = {
                "id": name, "parent": None, "depth": depth, "low": total.low, "parent_low": None, "n_convs": total.n,
                "n_children": total.children, "n_leaves": total.leaves, "saved_tokens": total.tokens,
                "ends": ends if here == end else None, "spans": earlier or later,
            }
            nodes.append(node)
            total.children, total.waiting = int(not earlier), [node]
        if up >= 0:
            below[up].absorb(total)
        below[at] = None
    return nodes


def turn_sequences(rows: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv`` and ``turns`` of every conversation, in order of turn, null first:
    each turn's 16-byte ``id`` (of role and text) and ``size`` in code points.

    A null role or text is empty.  Turns of equal number are ordered by id.
    Rows without a conversation are left out."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    # The role's length comes first, so that no other role and text give the same bytes.
    named = F.sha2(F.concat(F.octet_length(said[0]).cast("string"), F.lit(":"), *said).cast("binary"), 256)
    entry = F.struct(
        F.col(turn).alias("turn"), F.unhex(F.substring(named, 1, 2 * TURN_BYTES)).alias("id"), F.char_length(said[1]).alias("size")
    )
    turns = F.transform(F.sort_array(F.collect_list(entry)), lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size")))
    return rows.where(F.col(conv).isNotNull()).groupBy(F.col(conv).cast("long").alias("conv")).agg(turns.alias("turns"))


def distinct_sequences(convs: DataFrame) -> DataFrame:
    """Each distinct sequence of turns with how many conversations are just
    that, the smallest of their ids, and the SHA-256 of all, ascending.

    Ids are listed in short runs first, so that a sequence that very many
    conversations share reaches its task as few rows, read one by one."""
    key = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    runs = convs.select("conv", key.alias("key"), F.col("turns.size").alias("sizes")).groupBy(
        "key", F.shiftright("conv", ID_BITS).alias("run")
    ).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv").alias("low"),
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"),
    )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        schema = pa.schema([("key", pa.binary()), ("sizes", pa.list_(pa.int32())), ("n", pa.int64()), ("low", pa.int64()), ("ends", pa.string())])
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if held and held["key"] == row["key"]:
                    held["n"] += row["n"]
                    digest.update(b"," + row["ids"].encode())
                    continue
                if held:
                    done.append({**held, "ends": digest.hexdigest()})
                digest = sha256(row.pop("ids").encode())
                held = row
            yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([{**held, "ends": digest.hexdigest()}], schema)

    in_order = runs.repartition("key").sortWithinPartitions("key", "run").select("key", "sizes", "n", "low", "ids")
    return in_order.mapInArrow(joined, ENDS)


def prefix_trie(convs: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations' ``turns`` (see
    :func:`turn_sequences`), from the empty one on.

    ``conv_id`` is the smallest conversation that starts with it, and
    ``parent_conv_id`` that of the prefix one turn shorter (null for the empty
    one).  ``n_convs`` conversations start with it, ``n_children`` prefixes are
    one turn longer, and ``n_leaves`` in its subtree have none.
    ``saved_tokens`` are the code points that its subtree's turns need not be
    read again for.  ``ends_sha256`` is over the ids of the conversations that
    end here.  Without conversations there are no rows."""
    spark = convs.sparkSession
    work = fresh_work_dir(spark, "prefixes")
    distinct_sequences(convs).write.parquet(f"{work}/distinct")
    found = spark.read.parquet(f"{work}/distinct")
    size = found.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    found.repartitionByRange(size // RANGE_BYTES + 1, "key").withColumn("range", F.spark_partition_id()).write.parquet(f"{work}/ranges")
    ranges = spark.read.parquet(f"{work}/ranges")

    in_turn = Window.orderBy("range")  # one row a range
    edges = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "range", F.lag("last").over(in_turn).alias("before"), F.lead("first").over(in_turn).alias("after")
    )
    neighbours = edges.select("range", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("key")), F.struct(F.lit(1).alias("side"), F.col("after").alias("key"))
    )).alias("e")).select("range", "e.*")

    def grown(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        edge = {r["side"]: r["key"] for r in rows if r["side"]}
        own = sorted((r for r in rows if not r["side"]), key=lambda r: r["key"])
        return pa.Table.from_pylist(range_nodes(own, edge.get(-1), edge.get(1)), as_arrow)

    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    as_arrow = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in NODES.split(", "))])
    ranges.withColumn("side", F.lit(0)).unionByName(neighbours, allowMissingColumns=True).groupBy("range").applyInArrow(
        grown, NODES
    ).write.parquet(f"{work}/nodes")
    return whole_nodes(spark.read.parquet(f"{work}/nodes"))


def whole_nodes(nodes: DataFrame) -> DataFrame:
    """Add up the nodes that span ranges, and look up their ids for their children."""
    spanning = nodes.where("spans").groupBy("id").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("low").alias("low"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends").alias("ends"),
    )
    def out(parent: Column) -> list[Column]:
        ends = F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256))
        return [F.col("low").alias("conv_id"), F.col("depth"), parent.alias("parent_conv_id"), F.col("n_convs"), F.col("n_children"),
                F.col("n_leaves"), F.col("saved_tokens"), ends.alias("ends_sha256")]

    inner = nodes.where("not spans")
    below = spanning.unionByName(inner.where("parent is not null").select(*spanning.columns))
    above = spanning.select(F.col("id").alias("_above"), F.col("low").alias("_above_low"))
    return inner.where("parent is null").select(*out(F.col("parent_low"))).unionByName(
        below.join(above, below["parent"] == above["_above"], "left").select(*out(F.col("_above_low")))
    )
