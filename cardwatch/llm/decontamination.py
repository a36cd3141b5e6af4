"""Benchmark decontamination with spaced seeds.

Texts are cut into lower-case words.  Fixed masks over consecutive words choose which of them are hashed, so a substituted
word at an ignored place doesn't change the hash.  The masks' hashes at every place of every document meet those of the
benchmark items.  Around a hit the document is laid beside the item, word by word, and is contaminated if some WINDOW
consecutive words of the item, or all of a shorter item, agree in at least AGREEMENT of their places.

The masks miss nothing that agrees so far.  Three substituted words leave two of a window's five runs of three words whole,
and MASKS has a mask for each distance between two such runs.  One substituted word in five leaves four words that one of
SHORT_MASKS hashes; items shorter than a window use these.  Items of up to four words are found word for word.  Documents are
hashed with the masks that some item needs.

Every hash carries the words less than a window away from its place, which is all that a comparison needs, so its size doesn't
depend on the text's.  The benchmark's hashes are sent to all executors while there are at most BROADCAST_SEEDS of them, about
300 bytes each; a larger benchmark is joined by a shuffle.

Defined results: null and empty texts on either side never match.  Repeated documents are each found, repeated items give
repeated findings once each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.simhash import text_hash
from cardwatch.llm.storage import stored

# The words at 1 are hashed.
MASKS = ("111111", "111000111", "111000000111", "111000000000111")
SHORT_MASKS = ("1111", "11011", "10111", "11101")
WINDOW = 15
AGREEMENT = 0.8
BROADCAST_SEEDS = 250_000
AROUND = 2 * WINDOW - 1
BLOCK = 256


def masks_of(size: int) -> tuple[str, ...]:
    """The masks for items of this many words."""
    return MASKS if size >= WINDOW else SHORT_MASKS if size > 4 else ("1" * size,)


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words: runs of letters, marks and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """The hash of each mask at every place of rows (words, ...), as (seed, around) instead of words.

    around has AROUND words, that of the place in the middle, and null before and after the text.
    """
    edge = F.array_repeat(F.lit(None).cast("long"), WINDOW - 1)
    padded = rows.withColumn("words", F.concat(edge, "words", edge))
    # Long texts are cut into overlapping blocks first, because every place gets a copy of what it is taken from.
    last = F.greatest(F.size("words") - AROUND, F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), last, F.lit(BLOCK)), lambda i: F.slice("words", i + 1, BLOCK + AROUND - 1))
    # The outer forms keep the planner from cutting the text once more to look for empty ones.
    blocked = padded.select("*", F.explode_outer(blocks).alias("block")).drop("words")
    places = F.sequence(F.lit(1), F.greatest(F.size("block") - AROUND + 1, F.lit(1)))
    placed = blocked.select("*", F.explode_outer(places).alias("at"))
    placed = placed.withColumn("around", F.slice("block", F.col("at"), AROUND)).drop("block", "at")
    hashes = [F.when(F.get("around", F.lit(WINDOW + len(mask) - 2)).isNotNull() & F.get("around", F.lit(WINDOW - 1)).isNotNull(),
                     F.xxhash64(F.lit(mask), *[F.get("around", F.lit(WINDOW - 1 + i)) for i, bit in enumerate(mask) if bit == "1"]))
              for mask in masks]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def agreement(item: Column, found: Column, size: Column) -> Column:
    """The best share of equal places in any WINDOW consecutive ones; of an item shorter than that, in all of its size."""
    equal = F.zip_with(item, found, lambda a, b: F.coalesce(a == b, F.lit(False)))
    windows = F.sequence(F.lit(1), F.lit(WINDOW))
    return F.array_max(F.transform(windows, lambda i: F.size(F.filter(F.slice(equal, i, WINDOW), lambda e: e)))) / size


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, agreement) for each document (doc_id, text) and item (item_id, text) found in it."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = stored(items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW))), "items")
    sizes = {masks_of(r["size"]): [] for r in items.select("size").distinct().collect()}
    if not sizes:
        return docs.select("doc_id", text_hash().alias("text_hash"), F.lit(None).cast(benchmark.schema["item_id"].dataType).alias(
            "item_id"), F.lit(None).cast("double").alias("agreement")).limit(0)
    for size in range(1, WINDOW + 1):
        if masks_of(size) in sizes:
            sizes[masks_of(size)].append(size)
    known = reduce(DataFrame.unionByName, [seeds(items.where(F.col("size").isin(own)), masks) for masks, own in sizes.items()])
    known = stored(known.withColumnRenamed("around", "item"), "seeds")
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    masks = tuple(sorted({mask for own in sizes for mask in own}))
    places = seeds(docs.select("doc_id", text_hash().alias("text_hash"), word_hashes(F.col("text")).alias("words")), masks)
    found = places.join(known, "seed").groupBy("doc_id", "text_hash", "item_id").agg(
        F.max(agreement(F.col("item"), F.col("around"), F.col("size"))).alias("agreement"))
    return found.where(F.col("agreement") >= AGREEMENT)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, with the item."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", "item_id", "agreement")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a passage of the benchmark, with all their columns."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = stored(found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct(), "found")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    return docs.join(found, same, "left_anti")
