"""Mix document sources to target weights.

Every source's documents are put in a random order, repeated as often as the
target asks, and cut into blocks of about equal length.  A splitting tree then
deals the blocks to output shards: at each node the blocks of every source
that go left are drawn from the multivariate hypergeometric distribution, so
all quotas hold exactly and every shard is a fair sample of the mixture.
Each shard shuffles its own blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.llm.text import WORD, numbered
from relink.session import fresh_work_dir, reliable_checkpoint

BLOCK_WORDS = 20_000
SHARD_WORDS = 10_000_000
BUCKET_ROWS = 4096
MOST_SOURCES = 1_000_000  # their totals, not their documents, come to the driver
SUBTREES = 64
MOST_DRAWN = 900_000_000  # numpy draws from fewer than a billion


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """Words to take from each source: ``total`` shared by weight, where no
    source gives over ``most`` times its size and the excess goes to the others
    by weight, until none is above."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), float(total)
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > most * sizes)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        free &= ~over
    return targets


def draw_share(blocks: np.ndarray, part: int, whole: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source a fair draw of ``part / whole`` of them takes.

    Beyond ``MOST_DRAWN`` blocks, bundles of blocks are drawn, then single ones
    of what fills no bundle."""
    bundle = int(blocks.sum()) // MOST_DRAWN + 1
    bundles = blocks // bundle
    left = rng.multivariate_hypergeometric(bundles, round(int(bundles.sum()) * part / whole), method="marginals") * bundle
    rest = blocks - bundles * bundle
    return left + draw_share(rest, part, whole, rng) if rest.any() else left


def split_node(node: tuple, seed: int) -> list[tuple]:
    """The two halves of ``(first shard, last shard + 1, first blocks, numbers of blocks)``."""
    low, high, first, blocks = node
    middle = (low + high) // 2
    blocks = np.asarray(blocks)
    left = draw_share(blocks, middle - low, high - low, np.random.default_rng([seed, low, high]))
    return [(low, middle, list(first), left.tolist()),
            (middle, high, (np.asarray(first) + left).tolist(), (blocks - left).tolist())]


def deal_blocks(spark: SparkSession, blocks: Sequence[int], shards: int, seed: int) -> DataFrame:
    """``_no, _slot, shard`` for every block slot of every source.  The top of
    the tree is split here, and its subtrees by tasks."""
    nodes = [(0, shards, [0] * len(blocks), [int(b) for b in blocks])]
    while len(nodes) < min(SUBTREES, shards):
        nodes = [x for n in nodes for x in (split_node(n, seed) if n[1] - n[0] > 1 else [n])]

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            open_nodes = list(frame.itertuples(index=False, name=None))
            while open_nodes:
                node = open_nodes.pop()
                if node[1] - node[0] > 1:
                    open_nodes += split_node(node, seed)
                    continue
                first, count = np.asarray(node[2], np.int64), np.asarray(node[3], np.int64)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield pd.DataFrame({"_no": np.repeat(np.arange(len(count)), count),
                                    "_slot": np.repeat(first, count) + within, "shard": node[0]})

    tree = spark.createDataFrame(nodes, "low int, high int, first array<long>, blocks array<long>")
    return tree.repartition(len(nodes), "low").mapInPandas(leaves, "_no int, _slot long, shard int")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to its ``n``-th word, white space kept."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (n + lead).cast("int")), "")


def mix(
    docs: DataFrame, key: str, text: str, source: str, weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5, most: float = 2.0, seed: int = 11, keep_rest: bool = False,
) -> DataFrame:
    """The mixture: one row for each document and copy taken.

    Sizes are words.  Sources, ordered by code point with null last, weigh
    ``weights`` in turn and share ``share`` times all words; none gives over
    ``most`` times its size.  Adds ``size``, ``source_size``, ``target`` (the
    source's), ``copy`` (from 0), ``words`` (taken from this copy), ``shard`` and
    ``position`` in the shard; columns of these names are replaced.  A copy is
    taken whole, but for the last of each source, whose text is cut where the
    target is met.  Documents without words are taken by no source;
    ``keep_rest`` keeps what isn't taken, with ``copy`` null and no words.  The
    order depends on the keys and ``seed``, and for rows of one key on where
    they are stored, so reruns agree."""
    spark = docs.sparkSession
    added = ("size", "source_size", "target", "copy", "words", "shard", "position")
    docs, row = numbered(docs.drop(*added), "mixture")
    buckets = max(1, docs.count() // BUCKET_ROWS)
    # The plan needs sizes only; texts join it once, at the end.
    rows = docs.select(
        F.col(row).alias("_row"), F.xxhash64(F.lit(seed), F.col(key)).alias("_order"), F.col(source).alias("_from"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("_bucket", F.pmod(F.shiftright("_order", 20), F.lit(buckets)).cast("int"))
    path = f"{fresh_work_dir(spark, 'mixture')}/sizes"
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    totals = reliable_checkpoint(rows.groupBy("_from", "_bucket").agg(F.sum("size").alias("_words")))
    found = totals.groupBy("_from").agg(F.sum("_words").alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    found.sort(key=lambda r: (r["_from"] is None, r["_from"] or ""))
    sizes = [r["n"] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    blocks = [ceil(round(t) / BLOCK_WORDS) for t in targets]
    steps = [next(s for s in range(int(b * 0.618) + 1, 2 * b + 2) if gcd(s, b) == 1) if b else 1 for b in blocks]
    plan = spark.createDataFrame(
        [(r["_from"], i, n, float(t), b, s) for i, (r, n, t, b, s) in enumerate(zip(found, sizes, targets, blocks, steps))],
        f"_plan_from {rows.schema['_from'].dataType.simpleString()}, _no int, source_size long, target double, _blocks long, _step long",
    )

    before = Window.partitionBy("_from").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_words").over(before), F.lit(0))).join(
        plan, F.col("_from").eqNullSafe(F.col("_plan_from"))
    ).select(F.col("_from").alias("_o_from"), F.col("_bucket").alias("_o_bucket"), "_offset", "_no", "source_size", "target", "_blocks", "_step")
    inside = Window.partitionBy("_from", "_bucket").orderBy("_order", "_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, F.col("_from").eqNullSafe(F.col("_o_from")) & (F.col("_bucket") == F.col("_o_bucket"))
    )
    # Copies of a source lie end to end; a copy is taken as far as the target reaches.
    end, start = F.round("target").cast("long"), F.col("_offset") + F.col("_start")
    copies = F.when((F.col("size") > 0) & (end > start), F.sequence(F.lit(0), F.floor((end - start - 1) / F.col("source_size")).cast("int")))
    taken = placed.withColumn("copy", F.explode_outer(copies)).withColumn(
        "_at", F.col("_offset") + F.col("_start") + F.col("copy") * F.col("source_size")
    ).withColumn("words", F.when(F.col("copy").isNotNull(), F.least("size", end - F.col("_at"))).otherwise(0))
    if not keep_rest:
        taken = taken.where("copy is not null")
    slot = F.pmod(F.floor(F.col("_at") / BLOCK_WORDS) * F.col("_step"), F.col("_blocks"))
    # What isn't taken joins no block; its keys are spread, so that no task gets all of it.
    taken = taken.withColumn("_slot", F.coalesce(slot, -1 - F.pmod("_order", F.lit(1000))))
    shards = max(1, ceil(sum(targets) / SHARD_WORDS))
    dealt = taken.join(deal_blocks(spark, blocks, shards, seed), ["_no", "_slot"], "left" if keep_rest else "inner")
    local = Window.partitionBy("shard", F.when(F.col("copy").isNull(), F.col("_slot"))).orderBy(
        F.xxhash64("_order", "copy"), "_row", "copy"
    )
    dealt = dealt.withColumn("position", F.when(F.col("copy").isNotNull(), F.row_number().over(local))).select("_row", *added)
    whole = docs[text]
    cut = F.when(dealt["copy"].isNull() | (dealt["words"] == dealt["size"]), whole).otherwise(first_words(whole, dealt["words"]))
    return docs.join(dealt, docs[row] == dealt["_row"]).select(
        *[cut.alias(c) if c == text else docs[c] for c in docs.columns if c != row], *[dealt[c] for c in added]
    )


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes from every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs, "doc_id", "text", "source", keep_rest=True).groupBy("doc_id").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum("words").alias("taken"), F.min("shard").alias("first_shard"),
    )
