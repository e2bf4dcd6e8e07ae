"""Make this package importable in the Python workers of a session.

User functions that live in a module of this package are pickled by
reference, so workers must be able to import it. ``ship_package`` zips the
installed package once per application and adds it with ``addPyFile``; Spark
then copies it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    import eventide

    pkg_dir = os.path.dirname(os.path.abspath(eventide.__file__))
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="eventide-pyfiles-"), "eventide.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(target)
    _shipped.add(app)
