"""Each document beside the next one by doc_id, without sorting the table in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_PER_RANGE = 20_000
BEFORE_ALL = -(1 << 63)


def with_next(docs: DataFrame, compare: Callable[[int | None, str, str], tuple], schema: str, prepare: Callable = str) -> DataFrame:
    """compare(doc_id, own, following) for every row of docs (doc_id, text) and the next row by doc_id.

    own and following are (text, prepare(text)), so what prepare computes is computed once a document.  After the last row
    comes the first.  A null text is empty, a null doc_id comes first, and rows of the same doc_id are ordered by text.
    The ids are cut into ranges of about DOCS_PER_RANGE rows, each sorted in its own task; the first document of a range
    is also sent to the range before it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("doc_id", F.lit(BEFORE_ALL)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    n, least = rows.agg(F.count("*"), F.min("id")).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // DOCS_PER_RANGE)
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]) if ranges > 1 else F.array(F.lit(0.5))
    found = rows.agg(F.percentile_approx("id", shares, 10 * ranges)).first()[0] or []
    # Ranges begin at ids that exist, so none is empty.
    shared = spark.sparkContext.broadcast(np.array(sorted({i for i in found if i > least}), np.int64))

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        begins = shared.value
        own = np.searchsorted(begins, ids.to_numpy(), "right")
        first = np.concatenate(([least if n else 0], begins))[own] == ids.to_numpy()
        before = np.where(own > 0, own - 1, len(begins))
        # A guest of the range before has a negative number, -1 - range.
        return pd.Series([[o, -1 - b] if f else [o] for o, f, b in zip(own.tolist(), first.tolist(), before.tolist())])

    placed = rows.select("id", "text", F.explode(ranges_of("id")).alias("place"))
    placed = placed.select("id", "text", (F.col("place") < 0).alias("guest"),
                           F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("range"))
    ordered = placed.repartition(ranges, "range").sortWithinPartitions("range", "guest", "id", "text")
    names = [part.split()[0] for part in schema.split(", ")]

    def compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for doc_id, text, guest, place in zip(*(column.to_pylist() for column in batch.columns)):
                row = (place, guest, doc_id, (text, prepare(text)))
                if before and before[0] == place and not before[1]:
                    out.append(compare(None if before[2] == BEFORE_ALL else before[2], before[3], row[3]))
                before = row
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names=names)

    return ordered.mapInArrow(compare_sorted, schema)
