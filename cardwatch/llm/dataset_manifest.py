"""A Merkle manifest of a dataset: one digest for all rows, and for each row a short proof that it belongs to it.

Every document is a leaf.  The leaves of a source, in order of doc_id, are hashed together 16 at a time until one digest is left,
the source's subroot; the subroots, in order of source, are hashed to the root in the same way.  A proof holds the other digests
of each run on the way from the leaf to the root, so anybody who has the root can check one document without the others.

The proofs come from pointer jumping.  Every node above the leaves first points to its parent and holds its siblings there.  A join
of the nodes with themselves then replaces each pointer by that of the node it leads to and appends what that one holds, which
doubles the distance; a tree of depth d needs about log d joins.  The leaves of a run share all of the way but its first step, so a
run takes part once, and its leaves get their proofs at the end.

No join meets a hot key: at most 16^d nodes point to the same ancestor at distance d, and where these are many, the ancestors are
so few that Spark broadcasts them.

Defined results: a null counts as "-", so it differs from an empty text.  A null source is a source of its own and comes first.
A null doc_id comes first in its source, and rows of the same doc_id are ordered by their digests; repeated rows are leaves of
their own.  An empty table has no proofs.  Columns that are not hashed may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored

FAN_OUT = 16
HASHED = ("doc_id", "source", "lang", "n_chars", "text")
SOURCE_TREE, TOP_TREE = 1, 2  # a null source has the tree 0, so that it comes first
ROW_BITS = 33  # monotonically_increasing_id has the partition above these bits


def leaf_digest(text: Column | str = "text") -> Column:
    """Digest of a document with the given text; each value is preceded by its length, so none can run into the next."""
    values = [F.col(name).cast("string") for name in HASHED[:-1]] + [F.col(text) if isinstance(text, str) else text]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _with_positions(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """rows with their position `at` within their tree, by order, and the tree's `size`; a tree may span many tasks."""
    keys = ["tree", *order]
    row = F.monotonically_increasing_id().alias("row")
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("*", row), name)
    placed = placed.withColumn("part", F.shiftright("row", ROW_BITS))
    # One row for each tree and task.
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return placed.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """(tree, at, size, digest, kids): the next level.  A node that is alone in its tree stays as it is."""
    kids = F.array_sort(F.collect_list(F.struct("at", "digest", *carried)))
    runs = nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("run")).agg(kids.alias("kids"), F.max("size").alias("size"))
    digest = F.when(F.col("size") == 1, F.col("kids")[0]["digest"]).otherwise(F.sha2(F.array_join("kids.digest", ""), 256))
    return runs.select("tree", F.col("run").alias("at"), F.ceil(F.col("size") / FAN_OUT).alias("size"), digest.alias("digest"),
                       "kids", (F.col("size") == 1).alias("alone"))


def _siblings(place: Column) -> Column:
    """What stands before and after the digest at this place of its run."""
    before = F.array_join(F.slice("kids.digest", F.lit(1), place), "")
    after = F.array_join(F.slice("kids.digest", place + 2, F.lit(FAN_OUT)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _id(tree: Column | str, level: int | Column, at: Column | str) -> Column:
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct(F.col(tree).alias("tree") if isinstance(tree, str) else tree.alias("tree"), level.alias("level"),
                    (F.col(at) if isinstance(at, str) else at).cast("long").alias("at"))


def _climb(nodes: DataFrame, level: int, name: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Hashes the nodes of all trees up to one digest each: the pointers to the parents, and (tree, level, digest) of the tops."""
    pointers, tops = [], []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest"))
        if most <= 1:
            return pointers, tops
        runs = stored(_runs(nodes.where("size > 1")), f"{name}-{level}")
        kids = runs.select("tree", "at", "kids", F.posexplode("kids").alias("place", "kid"))
        pointers.append(kids.select(_id("tree", level, F.col("kid.at")).alias("id"), _id("tree", level + 1, "at").alias("up"),
                                    F.array(_siblings(F.col("place"))).alias("path")))
        nodes, most, level = runs, -(-most // FAN_OUT), level + 1


def inclusion_proofs(docs: DataFrame) -> DataFrame:
    """(doc_id, source, leaf, received_leaf, subroot, root, path) for every row of docs, which needs the columns HASHED.

    docs may also have the column received, the text as somebody got it; received_leaf is the digest with that text, and equals
    leaf without the column.  path has the digests before and after the node's own for each step up, the lowest first.
    """
    tree = F.struct(F.when(F.col("source").isNull(), 0).otherwise(SOURCE_TREE).alias("kind"), F.coalesce("source", F.lit("")).alias("name"))
    received = F.when(F.col("received").eqNullSafe(F.col("text")), F.lit(None)).otherwise(leaf_digest("received")) \
        if "received" in docs.columns else F.lit(None).cast("string")
    leaves = stored(docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"), received.alias("other")), "leaves")
    runs = stored(_runs(_with_positions(leaves, ["doc_id", "digest"], "placed"), "doc_id", "other"), "runs")

    pointers, tops = _climb(runs.select("tree", "at", "size", "digest"), 1, "level")
    sources = tops[0]
    for more in tops[1:]:
        sources = sources.unionByName(more)
    top = F.struct(F.lit(TOP_TREE).alias("kind"), F.lit("").alias("name"))
    sources = stored(_with_positions(sources.withColumnRenamed("tree", "of").withColumn("tree", top), ["of"], "sources"), "subroots")
    to_top = sources.select(_id("of", F.col("level"), F.lit(0)).alias("id"), _id("tree", 0, "at").alias("up"),
                            F.col("digest").alias("subroot"))
    upper, roots = _climb(sources.select("tree", "at", "size", "digest"), 0, "top")

    nodes = to_top.withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    for more in pointers + upper:
        nodes = nodes.unionByName(more, allowMissingColumns=True)
    nodes = nodes.withColumn("root", F.lit(None).cast("string"))
    for more in roots:
        ends = more.select(_id("tree", F.col("level"), F.lit(0)).alias("id"), F.col("digest").alias("root"))
        nodes = nodes.unionByName(ends, allowMissingColumns=True)
    depth = len(pointers) + 1 + len(upper)
    nodes = stored(nodes.withColumn("path", F.coalesce("path", F.array())), "pointers")
    for _ in range(depth.bit_length()):
        nodes = stored(_jumped(nodes), "pointers")

    way = nodes.where(F.col("id.level") == 1).select(F.col("id.tree").alias("tree"), F.col("id.at").alias("at"), "path", "subroot", "root")
    found = runs.join(way, ["tree", "at"]).select("*", F.posexplode("kids").alias("place", "kid"))
    first = F.when(F.col("alone"), F.array()).otherwise(F.array(_siblings(F.col("place"))))
    source = F.when(F.col("tree.kind") == SOURCE_TREE, F.col("tree.name"))
    return found.select("kid.doc_id", source.alias("source"), F.col("kid.digest").alias("leaf"),
                        F.coalesce("kid.other", "kid.digest").alias("received_leaf"), "subroot", "root",
                        F.concat(first, "path").alias("path"))


def _jumped(nodes: DataFrame) -> DataFrame:
    """Each pointer (id, up, path, subroot, root) moved on to where its target points.  Whoever has passed the root has no up."""
    ahead = nodes.select(F.col("id").alias("at"), F.col("up").alias("next"), F.col("path").alias("more"),
                         F.col("subroot").alias("their_subroot"), F.col("root").alias("their_root"))
    moved = nodes.where("up is not null").join(ahead, F.col("up") == F.col("at")).select(
        "id", F.col("next").alias("up"), F.concat("path", "more").alias("path"),
        F.coalesce("subroot", "their_subroot").alias("subroot"), F.col("their_root").alias("root"))
    return moved.unionByName(nodes.where("up is null"))


def proof_digest(path: Column | str = "path") -> Column:
    """One digest for all of a proof's siblings, from the lowest run to the highest."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
