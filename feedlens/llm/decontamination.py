"""Benchmark passages in documents: a set join on rare shingles, then an exact comparison.

A benchmark item is cut into windows of ten words.  A window can only stand in
a document that has all its shingles (runs of three words), so looking for one
of them is enough.  The rarest in the documents leaves the fewest places to
look at: an order by rarity with a prefix of one.  Where a place has too little
room before or after the shingle, it is dropped; the others are compared word
by word with the document.

All of it is DataFrame functions.  The documents are cut into words twice; what
is kept between the passes are the places of benchmark shingles.  Benchmark
tables are written before they are joined, so Spark knows their size and sends
them to the executors only where they are small.

Defined results for odd input: null and blank texts have no words and no hits,
null and blank items occur nowhere, an item with fewer words than a window is
one window.  Repeated ids are judged row by row, each by its own text, null ids
too; repeated items count once.  An empty benchmark leaves every document
clean.  Only the id and text columns are read.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import scratch_path

WINDOW = 10
SHINGLE = 3

#: Everything in ASCII but letters and digits.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAPS), "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back, with its size known."""
    folder = scratch_path(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, window, length): the distinct windows of every item, as words with blanks between."""
    words = items.select("item_id", words_of(_lower_ascii(F.col("text"))).alias("words")).filter(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1))))
    cut = words.select("item_id", "words", first.alias("first")).select(
        "item_id", F.slice("words", F.col("first"), window).alias("words")
    )
    return cut.select("item_id", F.array_join("words", " ").alias("window"), F.size("words").alias("length")).distinct()


def shingles(texts: DataFrame, keep: list[str], sizes: list[int]) -> DataFrame:
    """(``keep``..., n_words, at, shingle): fingerprints of all runs of ``sizes`` words of ``text``.

    Words are compared in upper case.  That finds every place where they are
    equal but for the case of A-Z, and a few more, which the comparison drops.
    """
    words = texts.select(*keep, words_of(F.upper("text")).alias("words"))
    shifted = [F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(max(sizes))]
    runs = words.select(*keep, F.size("words").alias("n_words"), F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
    part = lambda i: F.col("run").getField(f"w{i}")
    # The size is hashed too, or a run cut short by the end would pass for a shorter one.
    hashes = [
        F.when(part(n - 1).isNotNull(), F.xxhash64(F.lit(n), *(part(i) for i in range(n)))) for n in sizes
    ]
    shingle = hashes[0] if len(sizes) == 1 else F.explode(F.array(*hashes))
    return runs.select(*keep, "n_words", "at", shingle.alias("shingle")).filter(F.col("shingle").isNotNull())


def _candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, places): where in a document each window may stand, from its rarest shingle."""
    size = F.least("length", F.lit(SHINGLE))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect())
    if not sizes:
        return docs.limit(0).select("doc_id", F.array().cast("array<struct<start:int,length:int,window:string>>").alias("places"))
    texts = windows.withColumn("text", F.col("window"))
    of_size = [shingles(texts.filter(size == n), ["window", "length"], [n]) for n in sizes]
    parts = _stored(reduce(DataFrame.unionByName, of_size).withColumnRenamed("at", "offset"), "benchmark-shingles")
    known = _stored(parts.select("shingle").distinct(), "known-shingles")
    found = _stored(shingles(docs, ["doc_id"], sizes).join(known, "shingle", "left_semi"), "found-shingles")
    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min_by(F.struct("offset", "shingle"), F.struct(F.coalesce("n", F.lit(0)), "offset", "shingle"))
    prefixes = parts.join(counts, "shingle", "left").groupBy("window", "length").agg(rarest.alias("rarest"))
    start = F.col("at") - F.col("offset")
    return (
        found.join(_stored(prefixes.select("window", "length", "rarest.*"), "rarest-shingles"), "shingle")
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(start.alias("start"), "length", "window")).alias("places"))
    )


def _covered(places: Column) -> Column:
    """Words inside any of the places, overlaps counted once."""

    def add(done: Column, place: Column) -> Column:
        end = place["start"] + place["length"]
        fresh = F.greatest(end - F.greatest(done["end"], place["start"]), F.lit(0))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["n"] + fresh).alias("n"))

    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(places), nothing, add, lambda done: done["n"])


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that stand in a benchmark window, and the items they come from.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the
    item ids, sorted as strings and joined by commas) and contaminated.
    """
    docs = docs.select("doc_id", "text")
    by_item = _stored(item_windows(items, window), "benchmark-windows")
    candidates = _candidates(docs, by_item.select("window", "length").distinct())
    at_place = lambda p: _lower_ascii(F.array_join(F.slice("words", p["start"] + 1, p["length"]), " "))
    places = candidates.withColumnRenamed("doc_id", "id")
    compared = (
        docs.join(places, F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select("doc_id", words_of(F.col("text")).alias("words"), "places")
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.filter("places", lambda p: at_place(p) == p["window"]).alias("places"),
        )
        .select(
            "doc_id",
            "n_words",
            F.coalesce(_covered(F.col("places")), F.lit(0)).alias("n_hit"),
            F.array_sort(F.array_distinct("places.window")).alias("windows"),
        )
        .withColumn("found", F.when(F.col("n_hit") > 0, F.sha2(F.array_join("windows", "\n"), 256)))
    )
    judged = _stored(compared, "compared-documents")
    # Documents with the same windows share their items.
    texts = judged.filter("n_hit > 0").groupBy("found").agg(F.any_value("windows").alias("windows"))
    item = F.col("item_id").cast("string")
    items_of = (
        texts.select("found", F.explode("windows").alias("window"))
        .join(by_item, "window")
        .groupBy("found")
        .agg(F.array_sort(F.collect_set(item)).alias("items"))
        .select("found", F.size("items").cast("long").alias("n_items"), F.array_join("items", ",").alias("items"))
    )
    # Clean documents have nothing to look up, so they take no part in the join.
    hit = judged.filter("n_hit > 0").join(_stored(items_of, "found-items"), "found")
    return hit.unionByName(judged.filter("n_hit = 0"), allowMissingColumns=True).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document of the store, compared with the store's whole benchmark."""
    tables = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(*tables)
