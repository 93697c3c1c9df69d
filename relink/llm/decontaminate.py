"""Find benchmark passages in a corpus, also where their numbers, names or
units were exchanged.

Texts become templates: every number, name and unit turns into a placeholder
of its type.  Windows of template words are hash-joined between documents and
benchmark items.  A match must use its slots consistently: each value of the
item stands for one value of the document.  Where they don't, windows with
unchanged slots still count.  Windows
that are mostly slots are lengthened until their template is telling, and also
compared with their values as they are.

Whether a word is a name depends on its place in the sentence, so a copy can have
another template than its item.  Word for word copies are therefore also
searched for by their lower-cased words alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.llm.text import numbered, with_keys
from relink.session import fresh_work_dir, reliable_checkpoint

WINDOW = 8
LEAST_WORDS = 13
PLAIN = 4  # words besides slots that make a template rare enough to search for
MOST_BROADCAST = 1_000_000  # hashes of benchmark runs, of 12 bytes each

# Placeholders are private-use characters, which texts don't hold.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
SLOT = "\ue000-\ue002"
UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|miles?|met(?:er|re)s?|feet|inch(?:es)?|mg|g|kg|lbs?|oz|grams?|pounds?|tons?|ml|l|lit(?:er|re)s?"
    "|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|km/h|mph|percent|dollars?|euros?|cents?"
)


# A capitalised word inside a sentence, but not where the whole text is in capitals.
CAPITALISED = r"(?<=[\p{Ll},;] )\p{Lu}(?:(?=\p{L}*\p{Ll})\p{L}+|\p{L}++(?!(?:[,;] \p{Lu}+)*+\P{L}*+\p{Lu}(?!\p{Ll})))"


def slotted(text: Column, names: list[str]) -> Column:
    """The words of ``text``, lower-cased and without punctuation, where each
    number, name (a capitalised word inside a sentence, or one of ``names`` in
    any case and place) or unit after a number is a placeholder, followed by
    its value."""
    out = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SLOT}]", " ")
    out = F.regexp_replace(out, r"(?<=[0-9] ?)(?i:" + UNITS + r")(?![\p{L}0-9])", f" {UNIT}$0")
    out = F.regexp_replace(out, CAPITALISED, f"{NAME}$0")
    out = F.regexp_replace(out, "[0-9]+", f" {NUMBER}$0")
    words = F.filter(F.split(F.lower(out), r"[^\p{L}0-9" + SLOT + "]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.when(w.isin(names), F.concat(F.lit(NAME), w)).otherwise(w)) if names else words


def is_slot(word: Column) -> Column:
    return (word >= NUMBER) & (word < "\ue003")


def template(words: Column) -> Column:
    """Words with their slots' values taken off."""
    return F.transform(words, lambda w: F.when(is_slot(w), F.substring(w, 1, 1)).otherwise(w))


def _windows(rows: DataFrame, *keep: str, longest: Column, whole: Column) -> DataFrame:
    """One row for every window of ``_words``: its position, words, template
    and the template's hash.

    Where ``WINDOW`` words hold fewer than ``PLAIN`` plain ones, the window is
    lengthened to the right, and another one to the left, until it holds so
    many; and the ``WINDOW`` words themselves are a window whose template has
    its slots' values.  Windows of the lengths ``whole`` stand for items that
    have fewer plain words in all.  None is longer than ``longest``."""
    size = F.size("_words")
    plain = F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~is_slot(F.get("_words", i)))
    marked = rows.where(size >= WINDOW).select(*keep, "_words", F.concat(F.array(F.lit(-1)), plain, F.array(size)).alias("_plain"))
    mark, last = lambda k: F.get("_plain", k), F.size("_plain") - 1
    # Every position, and where the last plain word stands that a window from there needs.
    starts = F.flatten(F.transform(F.sequence(F.lit(1), last), lambda k: F.transform(
        F.sequence(mark(k - 1) + 1, mark(k)), lambda i: F.struct(i.alias("at"), mark(F.least(k + PLAIN - 1, last)).alias("needs")))))
    ends = F.when(last > PLAIN, F.flatten(F.transform(F.sequence(F.lit(PLAIN), last - 1), lambda k: F.transform(
        F.sequence(mark(k) + 1, mark(k + 1)), lambda e: F.struct(F.least(e - WINDOW, mark(k - PLAIN + 1)).alias("at"), e.alias("to"))))))
    marked = marked.select(*keep, "_words", starts.alias("_starts"), F.coalesce(ends, F.array().cast("array<struct<at:int,to:int>>")).alias("_ends"))

    def span(at: Column, to: Column, exact: bool = False) -> Column:
        return F.struct(at.alias("at"), to.alias("to"), F.lit(exact).alias("exact"))

    dense = F.filter("_starts", lambda s: s["needs"] >= s["at"] + WINDOW)
    spans = F.concat(
        F.transform("_starts", lambda s: span(s["at"], F.greatest(s["at"] + WINDOW, s["needs"] + 1))),
        F.transform(F.filter("_ends", lambda e: e["to"] - e["at"] > WINDOW), lambda e: span(e["at"], e["to"])),
        F.transform(dense, lambda s: span(s["at"], s["at"] + WINDOW, True)),
        F.flatten(F.transform(whole, lambda n: F.transform(
            F.filter("_starts", lambda s: s["needs"] >= s["at"] + n), lambda s: span(s["at"], s["at"] + n)))),
    )
    inside = F.filter(spans, lambda w: (w["at"] >= 0) & (w["to"] <= size) & (w["to"] - w["at"] <= longest))
    windows = F.transform(inside, lambda w: F.struct(w["at"].alias("at"), F.slice("_words", w["at"] + 1, w["to"] - w["at"]).alias("words"), w["exact"].alias("exact")))
    return marked.select(*keep, F.explode(windows).alias("_w")).select(*keep, "_w.*").withColumn(
        "_template", F.when(F.col("exact"), F.col("words")).otherwise(template(F.col("words")))
    ).withColumn("_hash", F.xxhash64("_template"))


def _hashes(rows: DataFrame) -> DataFrame:
    """Hashes of runs of one word less than a window, at every second word.
    Each window holds exactly one of them: its first or its last such run."""
    last = F.size("_words") - (WINDOW - 1)
    at = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(2)))
    return rows.select("_id", F.explode(F.transform(at, lambda i: F.xxhash64(F.slice("_words", i + 1, WINDOW - 1)))).alias("_hash"))


def plain_words(text: Column) -> Column:
    """The words of ``text``, lower-cased and without punctuation or placeholders."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}0-9]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """Every window of plain words with its position and hash."""
    last = F.size(words) - WINDOW
    each = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(i.alias("at"), F.slice(words, i + 1, WINDOW).alias("words")))
    return F.when(last >= 0, each)


def _copied(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Items that documents hold word for word, in any case: ``_id, _item, _size,
    _words`` (how many of the item's words)."""
    # The words are a column of their own, so that they are found once and not for every window.
    words = texts.select("_id", plain_words(F.col("_text")).alias("_plain"))
    found = words.select("_id", F.explode(_runs(F.col("_plain"))).alias("d")).withColumn("_hash", F.xxhash64("d.words"))
    both = found.join(known, (found["_hash"] == known["_hash"]) & (found["d.words"] == known["k.words"]))
    aligned = both.groupBy("_id", "_item", "_size", (F.col("d.at") - F.col("k.at")).alias("_shift")).agg(F.collect_set("k.at").alias("_ats"))
    covered = F.flatten(F.transform("_ats", lambda at: F.sequence(at, at + WINDOW - 1)))
    return aligned.select("_id", "_item", "_size", F.explode(covered).alias("_word")).groupBy("_id", "_item", "_size").agg(
        F.count_distinct("_word").alias("_words")
    )


def find_leaks(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """One row for each document and benchmark item that share at least
    ``LEAST_WORDS`` template words (or the whole item, if it is shorter), in
    runs of ``WINDOW`` words or more.

    Columns: the document's key, the item's key, ``matched_words`` and
    ``item_words``, and ``reparameterised``: whether some slot's value was
    exchanged.  Null and empty texts match nothing, nor do items of fewer than
    ``WINDOW`` words.  Null keys are matched like others."""
    work = fresh_work_dir(docs.sparkSession, "leaks")
    source = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    words = items.select(F.explode(slotted(F.col(item_text), [])).alias("_word")).where(F.col("_word").startswith(NAME))
    names = sorted(r["_word"][1:] for r in words.distinct().collect())
    known = items.select(F.col(item_key).alias("_item"), slotted(F.col(item_text), names).alias("_words")).distinct()
    known = reliable_checkpoint(known.withColumn("_size", F.size("_words")))
    plain = lambda words: F.size(F.filter(words, lambda w: ~is_slot(w)))
    # An item without any plain word is found by its values alone.
    few = F.when(plain("_words").between(1, PLAIN - 1), F.array("_size")).otherwise(F.array().cast("array<int>"))
    known = reliable_checkpoint(_windows(known.withColumn("_few", few), "_item", "_size", "_few", longest=F.col("_size"), whole=F.col("_few")))
    bounds = known.agg(F.max(F.size("words")).alias("longest"), F.collect_set(F.get("_few", F.lit(0))).alias("few")).first()
    runs = [F.xxhash64(F.slice(template(F.col("words")), first, WINDOW - 1)) for first in (1, 2)]
    itself = items.select(F.col(item_key).alias("_item"), plain_words(F.col(item_text)).alias("_plain")).distinct()
    itself = reliable_checkpoint(itself.select("_item", F.size("_plain").alias("_size"), F.explode(_runs(F.col("_plain"))).alias("k")).withColumn(
        "_hash", F.xxhash64("k.words")
    ))
    plain_runs = [F.xxhash64(F.slice("k.words", first, WINDOW - 1)) for first in (1, 2)]
    wanted = known.select(F.explode(F.array(*runs)).alias("_hash")).unionByName(
        itself.select(F.explode(F.array(*plain_runs)).alias("_hash"))
    ).distinct()
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)

    both_ways = F.array(template(slotted(F.col("_text"), names)), plain_words(F.col("_text")))
    hashes = _hashes(source.select("_id", F.explode(both_ways).alias("_words")))
    hashes.join(wanted, "_hash").select("_id").distinct().write.parquet(f"{work}/suspects")
    suspects = docs.sparkSession.read.parquet(f"{work}/suspects").withColumnRenamed("_id", "_suspect")
    texts = source.join(suspects, F.col("_id").eqNullSafe(F.col("_suspect")))
    found = _windows(
        texts.select("_id", slotted(F.col("_text"), names).alias("_words")), "_id",
        longest=F.lit(bounds["longest"] or 0), whole=F.array(*map(F.lit, sorted(bounds["few"]))).cast("array<int>"),
    )

    d, k = found.alias("d"), known.alias("k")
    pairs = F.filter(F.arrays_zip(F.col("k.words").alias("item"), F.col("d.words").alias("doc")),
                     lambda p: is_slot(p["item"]))
    matched = d.join(k, (F.col("d._hash") == F.col("k._hash")) & (F.col("d._template") == F.col("k._template"))).select(
        "_id", "_item", "_size", F.struct("k.at", F.size("k.words").alias("n")).alias("_at"), (F.col("d.at") - F.col("k.at")).alias("_shift"), pairs.alias("_pairs")
    )
    # An alignment has a few rows for each position of the item at most.
    changed = lambda pairs: F.exists(pairs, lambda p: p["item"] != p["doc"])
    aligned = matched.withColumn("_at", F.col("_at").withField("same", ~changed("_pairs"))).groupBy("_id", "_item", "_size", "_shift").agg(
        F.collect_set("_at").alias("_ats"), F.array_distinct(F.flatten(F.collect_set("_pairs"))).alias("_pairs")
    )
    items_values = F.size(F.array_distinct(F.transform("_pairs", lambda p: p["item"])))
    aligned = aligned.withColumn("_consistent", items_values == F.size("_pairs"))
    counted = F.filter("_ats", lambda a: F.col("_consistent") | a["same"])
    covered = F.flatten(F.transform(counted, lambda a: F.sequence(a["at"], a["at"] + a["n"] - 1)))
    leaks = aligned.select(
        "_id", "_item", "_size", F.explode(covered).alias("_word"), (F.col("_consistent") & changed("_pairs")).alias("_changed"),
    ).groupBy("_id", "_item", "_size").agg(F.count_distinct("_word").alias("_words"), F.max("_changed").alias("_changed"))
    copied = _copied(texts, itself).withColumn("_changed", F.lit(False))
    leaks = leaks.unionByName(copied).where(F.col("_words") >= F.least(F.lit(LEAST_WORDS), "_size")).groupBy("_id", "_item").agg(
        F.max("_words").alias("_words"), F.max("_size").alias("_size"), F.max("_changed").alias("_changed")
    )
    return leaks.select(
        F.col("_id").alias(key), F.col("_item").alias(item_key), F.col("_words").alias("matched_words"),
        F.col("_size").cast("long").alias("item_words"), F.col("_changed").alias("reparameterised"),
    )


def drop_leaks(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; columns as given.
    Each row is judged by its own text, also where others have its key."""
    rows, row = numbered(docs, "leaks")
    return with_keys(rows, row, find_leaks(rows, row, text, items, item_key, item_text).select(row).distinct(), "left_anti").drop(row)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they leak."""
    return find_leaks(
        spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text",
        spark.read.parquet(f"{root}/benchmark.parquet"), "item_id", "text",
    )
