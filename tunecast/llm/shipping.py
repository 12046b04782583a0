"""Making this package importable in Spark's Python workers."""

from __future__ import annotations

import pathlib
import tempfile
import zipfile

from pyspark.sql import SparkSession

import tunecast

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's modules to the workers, once per application, so that nodes need no installed copy."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = pathlib.Path(tunecast.__file__).resolve().parent
    archive = pathlib.Path(tempfile.mkdtemp(prefix="tunecast-")) / "tunecast_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
