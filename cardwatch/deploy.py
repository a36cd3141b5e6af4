"""Ship this package to executors for jobs that run Python on them."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession, work_dir: str | None = None) -> None:
    """Zip the cardwatch package and add it to the session's Python path on every executor.

    Clusters where the package is installed on executors need not call this.
    The archive is written to work_dir (a new local temporary folder when None).
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_dir or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archive = shutil.make_archive(os.path.join(target, "cardwatch"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="cardwatch")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
