"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on what the stage before it kept; run() stores every stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.decontamination import drop_contaminated
from cardwatch.llm.language_id import keep_known_languages
from cardwatch.llm.packing import pack_kept_documents
from cardwatch.llm.secret_scan import mask_secrets
from cardwatch.llm.simhash import keep_first_of_group
from cardwatch.llm.storage import stored

STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_first_of_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("packing", pack_kept_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir; the result has a row for each piece of a document in a sequence."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
