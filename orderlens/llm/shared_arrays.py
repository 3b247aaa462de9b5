"""Arrays that every executor maps from one file, so that its Python processes share the pages."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def share_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Hand ``arrays`` to the executors, also to those started later; returns the name to open them by."""
    name = f"arrays-{uuid.uuid4().hex}"
    scratch = tempfile.mkdtemp(prefix="arrays-")
    atexit.register(shutil.rmtree, scratch, ignore_errors=True)
    parts = os.path.join(scratch, "parts")
    os.mkdir(parts)
    for part, values in arrays.items():
        np.save(os.path.join(parts, f"{part}.npy"), np.ascontiguousarray(values))
    packed = shutil.make_archive(os.path.join(scratch, name), "zip", parts)
    spark.sparkContext.addArchive(f"{packed}#{name}")
    return name


@lru_cache(maxsize=4)
def shared_arrays(name: str) -> dict[str, np.ndarray]:
    """The arrays shared under ``name``, inside a task."""
    folder = SparkFiles.get(name)
    return {f.removesuffix(".npy"): np.load(os.path.join(folder, f), mmap_mode="r") for f in sorted(os.listdir(folder)) if f.endswith(".npy")}
