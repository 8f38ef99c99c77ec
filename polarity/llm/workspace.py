"""Intermediate tables, and access to the corpus tables.

Iterative operators cut their lineage by writing a table into the cluster's
shared checkpoint folder and reading it back, so a lost executor costs a reread
and not a recomputation.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from polarity.sources.scratch import new_run_dir
from polarity.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file (about 1 MB) of ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut into smaller ones, which bounds what a Python task holds.

    They are copies: some Arrow functions on strings misread the offsets of a slice.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.take(pa.array(range(start, min(start + rows, batch.num_rows))))


class Workspace:
    """A fresh folder for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_run_dir(spark, name)
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table of this run and read it back."""
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a table that ``keep`` of this workspace returned and nothing needs any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in {os.path.dirname(file) for file in df.inputFiles()}:
            if f"{self.path.split(':')[-1].lstrip('/')}/" in folder:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(conf).delete(path, True)
