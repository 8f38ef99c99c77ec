"""Reading the input tables and the labelled CSV corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polarity import schemas

TABLE_SCHEMAS = {
    "labeled_train": schemas.LABELED,
    "labeled_valid": schemas.LABELED,
    "post_requests": schemas.POST_REQUEST,
    "messages": schemas.MESSAGE,
    "raw_events": schemas.RAW_RECORD,
    "result_events": schemas.RESULT_RECORD,
}


#: Session setting: partitions that tables and micro-batches are dealt over after reading.
READ_PARTITIONS = "polarity.read.partitions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema.

    An explicit schema skips inference and lets Catalyst prune columns and push
    filters into the scan. See ``spread`` for tables of very few, large splits.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return spread(reader.parquet(table_path(tables_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many partitions as ``polarity.read.partitions`` says, if it is set.

    The jobs are CPU-bound per row (regexes, JSON, tokenising, scoring). Tables whose files
    are single row groups give few splits and keep few cores busy; for such tables a session
    can ask for this shuffle. It does not depend on the table's size.
    """
    partitions = df.sparkSession.conf.get(READ_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_labeled_csv(
    spark: SparkSession, path: str, multi_line: bool = False, escape: str | None = None
) -> DataFrame:
    """Read a headerless ``id, entity, sentiment, text`` CSV, named by position.

    Spark's CSV defaults apply: an empty field is null, a quoted newline ends the
    record unless ``multi_line`` is set, and ``""`` is not unescaped unless
    ``escape='"'`` is given.
    """
    reader = spark.read.schema(schemas.LABELED).option("header", "false")
    if multi_line:
        reader = reader.option("multiLine", "true")
    if escape is not None:
        reader = reader.option("escape", escape)
    return reader.csv(path)
