"""Intermediate results on storage that every executor and the driver share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import checkpoint_dir


#: Folders by the tables that :func:`materialise` returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; the warehouse, which is shared too, where that is unset."""
    return checkpoint_dir(spark) or spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir")


def materialise(df: DataFrame, name: str, last_reader_of: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage: later stages survive lost executors without
    computing ``df`` again, see its true size when joins are planned, and can
    split skewed keys. The folder is new for each call and goes when the
    session's JVM ends. Tables returned by earlier calls that nothing reads after
    ``df`` can be given as ``last_reader_of``; their folders go once ``df`` is written.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    for table in last_reader_of:
        used = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        used.getFileSystem(spark._jsc.hadoopConfiguration()).delete(used, True)
    written = spark.read.schema(df.schema).parquet(path)
    _folders[written] = path
    return written
