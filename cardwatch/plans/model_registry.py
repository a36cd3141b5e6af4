"""Saved attack models, and which of them scoring jobs load.

A model is saved once in a folder of its own.  Promoting it adds a record to a table; the newest record names the model in use.
So a model in use is never overwritten, and a job that stops between saving and promoting leaves the old one in use.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch.functions.columns import unix_micros
from cardwatch.operators import model

PROMOTIONS = T.StructType([T.StructField("path", T.StringType()), T.StructField("train_rows", T.LongType())])
FIRST_SHARE = 0.35  # share of the labelled rows, in time order, for the first model where none is saved yet


@dataclass(frozen=True)
class SavedModel:
    model: PipelineModel
    path: str
    train_rows: int
