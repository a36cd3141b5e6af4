"""SimHash near-duplicate groups, found by multi-index hashing.

A document's fingerprint has 64 bits.  Each word shingle of the lower-cased text is hashed with XXH64, and a bit of the
fingerprint is set when it is set in more than half of these hashes.  Two documents are linked when their fingerprints
differ in at most max_bits bits, and a group is everything reachable over links.

Finding the links without comparing all pairs: each fingerprint is cut into two halves.  When two fingerprints differ in
at most four bits, one half differs in at most two, so the Hamming balls of radius one around these halves meet.  Every
fingerprint therefore looks itself up under its own half and under the 32 halves one bit away, for both halves; whoever
meets under a key is a candidate, and the whole distance is then computed.

Only distinct fingerprints take part, so exact copies cost nothing here.  A family of near copies would still meet under
the same keys again and again.  Its members are first compared with the smallest fingerprint of their key, which costs one
row each.  Only where a key then still holds several groups, its fingerprints are looked up once more, under all values
around the whole fingerprint.  That takes about 2,000 rows for each of them with four bits, however many they are.

Every table here grows with the corpus, so all joins are sort-merge joins and nothing passes through the driver.

Defined results: a null text counts as empty; a text without words has fingerprint zero and is linked like any other.
Repeated rows keep their places in the result.  A group in which no row has a doc_id has the component_id null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.components import components
from cardwatch.llm.storage import stored

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
BLOCK = 1 << 15
HALF = 32


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a text, as an unsigned integer."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    ends = ends[-last:].tolist()
    starts = starts[:last].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, last, BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series, shingle_words: pd.Series) -> pd.Series:
    size = int(shingle_words.iloc[0]) if len(texts) else 1
    return pd.Series(np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64))


def _turned(fp: Column | str) -> Column:
    """The fingerprint with its halves swapped."""
    return F.shiftleft(fp, HALF).bitwiseOR(F.shiftrightunsigned(fp, HALF))


def _keys(prints: DataFrame, radius: int) -> DataFrame:
    """(key, value): every fingerprint under all values that differ in at most radius bits from one of its halves.

    value is the fingerprint turned so that this half comes first.  Keys of the lower half are negative, so that the halves
    never meet.
    """
    balls = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(HALF), r)]
    ball = F.expr(f"explode(array({','.join(f'{m}L' for m in balls)}))")
    high, low = F.shiftrightunsigned("fp", HALF), F.col("fp").bitwiseAND((1 << HALF) - 1)
    keys = F.explode(F.array(F.struct(high.bitwiseXOR(F.col("ball")).alias("key"), F.col("fp").alias("value")),
                             F.struct(F.bitwise_not(low.bitwiseXOR(F.col("ball"))).alias("key"), _turned("fp").alias("value"))))
    return prints.select("fp", ball.alias("ball")).select(keys.alias("at")).select("at.key", "at.value")


def _bridges(grouped: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): groups of (fp, root) with members that differ in at most max_bits bits; enough of these pairs to join all such groups.

    Two fingerprints are that near exactly when some value lies at most half of max_bits away from each.  So every fingerprint
    goes to all values around it, and whoever shares a value is linked, without a comparison of pairs.  Of an odd max_bits only one
    of the two may be the bit further away.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    bits = [1 << b for b in range(63)] + [-1 << 63]
    around = [(r > near, sum(some)) for r in range(far + 1) for some in combinations(bits, r)]

    def values(further: bool) -> DataFrame:
        ball = F.expr(f"explode(array({','.join(f'{mask}L' for outer, mask in around if outer == further)}))")
        rows = grouped.select("fp", "root", ball.alias("mask"))
        return rows.select(F.col("fp").bitwiseXOR(F.col("mask")).alias("value"), F.lit(further).alias("further"), "root")

    rows = values(False).unionByName(values(True)) if far > near else values(False)
    first = F.first(F.struct("further", "root")).over(Window.partitionBy("value").orderBy("further", "root"))
    met = rows.withColumn("first", first).where("not first.further and root != first.root")
    return met.select(F.col("first.root").alias("a"), F.col("root").alias("b")).distinct()


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root): the group, named by its smallest member, of each fingerprint that has a link to another one."""
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    keyed = _keys(prints, (max_bits // 2 + 1) // 2)
    shared = keyed.groupBy("key").agg(F.min("value").alias("centre"), F.max("value").alias("last")).where("centre != last")
    # Fingerprints with an equal half meet under all its keys; that half itself is enough.
    half = F.shiftrightunsigned("centre", HALF)
    shared = shared.where((half != F.shiftrightunsigned("last", HALF)) | F.col("key").isin(half, F.bitwise_not(half)))

    def turned_back(value: str) -> Column:
        return F.when(F.col("key") < 0, _turned(value)).otherwise(F.col(value)).alias("fp" if value == "value" else value)

    met = stored(keyed.join(shared.select("key", "centre").hint("merge"), "key").select("key", turned_back("value"), turned_back("centre")), "met")
    first = components(met.select(F.col("centre").alias("a"), F.col("fp").alias("b")).where("a != b").where(near))

    # Only fingerprints under a key that still holds several groups can have links that are not yet known.
    grouped = stored(met.join(first.hint("merge"), met["fp"] == first["node"], "left")
                     .select("key", "fp", F.coalesce("root", "fp").alias("root")), "grouped")
    mixed = grouped.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").select("key")
    open_groups = grouped.join(mixed.hint("merge"), "key", "left_semi").select("fp", "root").distinct()
    # Each of these few rows becomes thousands, so they are dealt to all tasks first.
    tasks = int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bridges = _bridges(open_groups.repartition(tasks, "fp"), max_bits)
    second = components(bridges).select(F.col("node").alias("old"), F.col("root").alias("joined"))
    firsts = (first.select(F.col("node").alias("fp"), F.col("root").alias("old"))
              .union(second.select(F.col("old").alias("fp"), "old")).distinct())
    return firsts.join(second.hint("merge"), "old", "left").select("fp", F.coalesce("joined", "old").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, text_hash, fp, root, component_id) of every row of docs, which needs doc_id and text.

    root is the smallest fingerprint of the row's group and component_id the smallest doc_id in it.
    """
    marked = stored(docs.select("doc_id", text_hash().alias("text_hash"),
                                _fingerprints("text", F.lit(shingle_words)).alias("fp")), "fingerprints")
    ids = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = linked_fingerprints(ids.select("fp"), max_bits)
    rooted = stored(ids.join(links.hint("merge"), "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "rooted")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest.hint("merge"), "root").select("fp", "root", "component_id"), "named")
    return marked.join(named.hint("merge"), "fp")


def text_hash() -> Column:
    """Tells texts of the same doc_id apart."""
    return F.xxhash64("text")


def document_simhash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id, with all its columns.

    Of repeated rows with that doc_id and the same text one stays.
    """
    copies = near_duplicate_groups(docs).groupBy("root", F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash").count()
    first = copies.groupBy("root").agg(F.min(F.struct("no_id", "doc_id", "text_hash", "count")).alias("first"))
    first = stored(first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"),
                                (F.col("first.count") > 1).alias("repeated")), "kept")

    def matching(keys: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(keys["kept_id"]) & (F.xxhash64(docs["text"]) == keys["kept_hash"])
        return docs.join(keys.hint("shuffle_hash"), same, "left_semi")

    repeated = first.where("repeated")
    if repeated.isEmpty():
        return matching(first)
    once = matching(repeated).groupBy("doc_id", F.xxhash64("text")).agg(F.first(F.struct("*")).alias("row"))
    return matching(first.where("not repeated")).unionByName(once.select("row.*"))
