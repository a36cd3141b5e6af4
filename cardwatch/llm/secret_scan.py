"""Scan for secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is the whole value assigned to a credential's name, whatever its length and signs, or a run of at least
LEAST_LENGTH letters, digits and + / _ - that has a digit in it or begins like a known issuer's key.  Card numbers, ids, file
names and hashes look like that too, and a sentence can follow the word "password:".  A random forest tells them from secrets by the candidate's length, its changes between letters
and digits, how much of it is made of dictionary words, whether it stands in a path, and the words beside it.

It is trained on labelled findings, at most about TRAINING_ROWS of them.  Without a table of labels, findings label
themselves where their context leaves no doubt (see context_label); the forest decides on all of them.  Where the labels are
all of one kind, or there are none, there is nothing to train and they decide alone.

Defined results: null and empty texts have no findings.  A candidate that a text repeats is one finding, at its first place
and with the highest score of all its places.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.simhash import text_hash
from cardwatch.llm.storage import stored

LEAST_LENGTH = 16
CONTEXT = 40
TRAINING_ROWS = 20_000
TREES = 20
NAME = r"(?:token|secret|passw(?:or)?d|pwd|credential|auth|api[_-]?key|access[_-]?key|private[_-]?key)"
ASSIGNED = rf"""(?i){NAME}["']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}["'`]?$"""
# In quotes a value ends at the same quote, else before a space or quote and without punctuation at its end.
VALUE = (rf"""(?<=[=:\s"'`])(?<=[=:]\s{{0,3}}["'`]?)(?<=(?i:{NAME})["']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}["'`]?)"""
         r"""(?:(?<=")(?:[^"\\\r\n]++|\\.)++(?=")|(?<=')(?:[^'\\\r\n]++|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"""
         r"""|[^\s"'`=:][^\s"'`]*(?<![,;.)\]}>]))""")
# Access keys of cloud, code hosting, chat and payment services begin like this.
ISSUED = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^xox[abprs]-|^sk_live_|^AIza"
RUN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9]|AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk_live_|AIza)"
       rf"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}+")
CANDIDATE = f"{VALUE}|{RUN}"
# Secrets like this are no ordinary words, so they are masked wherever the text holds them.
UNMISTAKABLE = rf"(?s)^(?=.*[0-9]).{{6,}}|^.{{{LEAST_LENGTH},}}"
# Words that file names, paths, identifiers and placeholders are made of.
DICTIONARY = """
    access account admin article assets backup build cache class config content copy data default demo document download example
    file final image index item list local main model name order page photo product public release report sample section server
    session source static system table test thumb title update upload user value version video
""".split()
FEATURES = ("length", "transitions", "digits", "capitals", "dictionary", "separators", "in_path", "assigned", "secret_near",
            "quoted", "sentence")


def _pieces(text: Column) -> tuple[Column, Column]:
    """The candidates in a text, and what stands before, between and after them."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE)


def _starts(candidates: Column, between: Column) -> Column:
    """Where the candidates begin, counted from 1."""

    def add(state: Column, lengths: Column) -> Column:
        start = state["at"] + lengths["before"]
        return F.struct((start + lengths["own"]).alias("at"), F.array_append(state["starts"], start).alias("starts"))

    lengths = F.zip_with(between, candidates, lambda gap, own: F.struct(
        F.length(gap).alias("before"), F.coalesce(F.length(own), F.lit(0)).alias("own")))
    begin = F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<int>)").alias("starts"))
    return F.aggregate(lengths, begin, add, lambda state: state["starts"])


def findings(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_hash, candidate, start, before, after) of every place of a candidate in docs (doc_id, text).

    row tells repeated documents apart; start counts from 1.
    """
    candidates, between = _pieces(F.col("text"))
    found = docs.select("doc_id", "text", candidates.alias("candidates")).where(F.size("candidates") > 0)
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_hash().alias("text_hash"), "text", F.explode(
        F.arrays_zip("candidates", _starts(F.col("candidates"), between).alias("starts"))).alias("place"))
    found = found.where("place.candidates is not null").select(
        "row", "doc_id", "text_hash", "text", F.col("place")["candidates"].alias("candidate"), F.col("place")["starts"].alias("start"))
    start = F.col("start")
    return found.select(
        "row", "doc_id", "text_hash", "candidate", "start",
        F.substring("text", F.greatest(start - CONTEXT, F.lit(1)), F.least(start - 1, F.lit(CONTEXT))).alias("before"),
        F.substring("text", start + F.length("candidate"), F.lit(CONTEXT)).alias("after"))


def with_features(found: DataFrame) -> DataFrame:
    candidate, before = F.col("candidate"), F.col("before")
    length = F.length(candidate)

    def share(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    rest = F.regexp_replace(F.lower(candidate), "|".join(DICTIONARY), "")
    features = {
        "length": length,
        "transitions": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "dictionary": 1 - F.length(rest) / length,
        "separators": share("[/_-]"),
        "in_path": before.rlike(r"(?:/|\\|\.|://\S*)$") | F.col("after").rlike(r"^\.[a-z]{2,4}\b"),
        "assigned": before.rlike(ASSIGNED),
        "secret_near": before.rlike(r"(?i)token|secret|passw|key|credential|auth"),
        "quoted": before.rlike("[\"'`]$"),
        "sentence": candidate.rlike(r"^\p{L}+$") & before.rlike(r":\s+$") & F.col("after").rlike(r"^[,;]? +\p{L}"),
    }
    return found.withColumns({name: column.cast("double") for name, column in features.items()})


def context_label(found: DataFrame) -> DataFrame:
    """Adds label: 1 for keys of a known issuer and values assigned to a credential's name, 0 for numbers, for what is largely
    dictionary words or stands in a path and for the first word of a sentence, null for the rest."""
    sentence = F.col("sentence") == 1
    secret = F.col("candidate").rlike(ISSUED) | (F.col("assigned") == 1) & (F.col("dictionary") < 0.3) & ~sentence
    harmless = (F.col("digits") == 1) | (F.col("dictionary") >= 0.3) | (F.col("in_path") == 1)
    return found.withColumn("label", F.when(secret, 1.0).when(sentence | harmless & (F.col("assigned") == 0), 0.0))


def scored(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds score, the forest's chance that a finding is a secret, to findings with features and a label."""
    counts = {r["label"]: r["count"] for r in labelled.where("label is not null").groupBy("label").count().collect()}
    if len(counts) < 2:
        return found.withColumn("score", F.coalesce("label", F.lit(0.0)))
    fractions = {label: min(1.0, TRAINING_ROWS / 2 / n) for label, n in counts.items()}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=TREES, maxDepth=6, seed=7)
    model = forest.fit(assembler.transform(labelled.sampleBy("label", fractions, 7)))
    return model.transform(assembler.transform(found)).withColumn("score", vector_to_array("probability")[1])


def secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, text_hash, secret, start, score) of the secrets in docs.

    labelled has the columns of with_features and label (0 or 1); by default the findings' own context labels them.
    """
    found = stored(context_label(with_features(findings(docs))), "findings")
    kept = scored(found, found if labelled is None else labelled).groupBy(
        "row", "doc_id", "text_hash", F.col("candidate").alias("secret")).agg(F.min("start").alias("start"), F.max("score").alias("score"))
    return kept.where("score >= 0.5").drop("row")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the documents hold secrets; the secrets themselves are given by their hash only."""
    found = secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "start", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "score")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by [SECRET] and n_chars counted anew where that changes it."""
    found = secrets(docs).groupBy("doc_id", "text_hash").agg(F.collect_set("secret").alias("secrets"))
    found = stored(found.select(F.struct("*").alias("found")), "secrets")
    same = docs["doc_id"].eqNullSafe(found["found.doc_id"]) & (F.xxhash64(docs["text"]) == found["found.text_hash"])
    joined = docs.join(found, same, "left")
    candidates, between = _pieces(docs["text"])
    text = F.array_join(F.zip_with(between, candidates, lambda gap, own: F.concat(gap, F.when(
        F.array_contains(found["found.secrets"], own), "[SECRET]").otherwise(F.coalesce(own, F.lit(""))))), "")
    # Longer secrets first, so that none is cut by a part of it.
    ordered = F.array_sort(F.filter(found["found.secrets"], lambda secret: secret.rlike(UNMISTAKABLE)),
                           lambda a, b: F.length(b) - F.length(a))
    text = F.when(found["found"].isNull(), docs["text"]).otherwise(
        F.aggregate(ordered, text, lambda text, secret: F.replace(text, secret, F.lit("[SECRET]"))))
    changed = {"text": text, "n_chars": F.when(found["found"].isNull(), docs["n_chars"]).otherwise(F.length(text))
               if "n_chars" in docs.columns else None}
    return joined.select([changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else docs[c] for c in docs.columns])
