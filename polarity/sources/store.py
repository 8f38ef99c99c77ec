"""The message store as append-only Parquet tables.

Layout under the store path::

    messages/part=<batch>/     stored messages written by one batch, in files by id range
    key_blocks/part=<batch>/   which of its files hold which ids and request numbers
    id_marks/part=<batch>/     one row per batch: its largest id and row count
    result_compactions/compaction=<name>/   the result batches a compaction folds in
    results/batch=<batch>/     the last result per id seen by one batch
    model_versions/version=<n>/   written when a model has scored the whole store anew
    quarantine/<kind>/batch=<batch>/   rows set aside with a reason

Every batch owns its folder and overwrites only that folder, so a rerun or a
replayed micro-batch rewrites identical rows instead of adding them twice. The
current state of a message is read as its stored row with the latest result
over all batches applied (merge on read): a later result wins no matter which
batch brought it, and a result that arrived before its message attaches once
the message is stored. ``compact_results`` folds the result log into one
batch and records the batches it covers; readers then skip those folders by
partition pruning, so reads stay bounded while nothing is deleted.

Lookups by id or request number (``near``) read only the files that may hold one of
the keys: a late batch of results touches a few files, not the history.

Results carry the version of the model that was current when they were stored. Results
of a later version replace those of earlier ones, whenever they were published.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, VariantType

from polarity import schemas
from polarity.operators.results import apply_results

STORED_MESSAGE = StructType(
    [*schemas.MESSAGE.fields, StructField("request_seq", LongType())]
)
RESULT_LOG = StructType(
    [
        StructField("id", LongType()),
        StructField("sentiment", StringType()),
        StructField("score", schemas.PROCESSED_DATA["score"].dataType),
        *[f for f in schemas.RESULT_RECORD.fields if f.name in schemas.RECORD_ORDER],
        StructField("model_version", IntegerType()),
    ]
)
#: Results are ordered by these; the greatest wins.
RESULT_ORDER = ["model_version", *schemas.RECORD_ORDER]

#: Keys that share all but their lowest bits are one block of the key index (1,024 keys).
BLOCK_BITS = 10
KEY_BLOCKS = StructType(
    [StructField("file", StringType()), StructField("id", LongType()), StructField("request_seq", LongType())]
)
SNAPSHOT = "0-snapshot"


def batch_name(prefix: str, batch_id: int) -> str:
    """Folder name of a numbered batch; names sort in batch order."""
    return f"{prefix}-{batch_id:012d}"


class MessageStore:
    """Append-only message store at ``path`` (any Hadoop file system URI).

    ``snapshot`` names an existing table of stored messages that the store
    reads in place, as its first batch, instead of copying it.

    With ``open_payloads``, ``processed_data`` is a variant that may hold any keys; merging
    results sets ``sentiment`` and ``score`` and keeps the others.
    """

    def __init__(
        self, spark: SparkSession, path: str, snapshot: str | None = None, open_payloads: bool = False
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshot = snapshot
        own = {"processed_data": VariantType()} if open_payloads else {}
        self.schema = StructType([StructField(f.name, own.get(f.name, f.dataType)) for f in STORED_MESSAGE.fields])

    # -------------------------------------------------------------- paths

    @property
    def messages_path(self) -> str:
        return f"{self.path}/messages"

    @property
    def results_path(self) -> str:
        return f"{self.path}/results"

    @property
    def id_marks_path(self) -> str:
        return f"{self.path}/id_marks"

    def quarantine_path(self, kind: str) -> str:
        return f"{self.path}/quarantine/{kind}"

    def _read(self, path: str, schema: StructType) -> DataFrame:
        """Read a store table, or an empty one when nothing was written yet."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    # -------------------------------------------------------------- writes

    def seed(self, messages: DataFrame) -> None:
        """Load an existing snapshot of stored messages as the first batch."""
        self.append(messages.withColumn("request_seq", F.lit(None).cast("bigint")), SNAPSHOT)

    def append(self, rows: DataFrame, batch: str, in_order: bool = False) -> None:
        """Write ``batch``'s messages, replacing whatever that batch wrote before,
        then record the batch's largest id and which file holds which keys, so later
        batches need not scan the store for them.

        ``in_order`` says that the partitions of ``rows`` hold successive id ranges already.
        """
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        target = f"{self.messages_path}/part={batch}"
        rows = rows.select(*cols)
        if not in_order:
            rows = rows.repartitionByRange("id").sortWithinPartitions("id")
        rows.write.mode("overwrite").parquet(target)
        written = self.spark.read.schema(self.schema).parquet(target)
        self._index(written, batch)
        marks = written.agg(F.max("id").alias("max_id"), F.count(F.lit(1)).alias("n_rows"))
        marks.coalesce(1).write.mode("overwrite").parquet(f"{self.id_marks_path}/part={batch}")

    def _index(self, written: DataFrame, batch: str) -> None:
        """Note the blocks of ids and request numbers in each file of a batch."""
        keys = [F.shiftright(key, BLOCK_BITS).alias(key) for key in ("id", "request_seq")]
        blocks = written.select(F.col("_metadata.file_path").alias("file"), *keys).distinct()
        blocks.write.mode("overwrite").parquet(f"{self.path}/key_blocks/part={batch}")

    def add_results(self, latest: DataFrame, batch: str, model_version: int | None = None) -> None:
        """Write ``batch``'s last result per id, replacing that batch's earlier write.

        They count as results of ``model_version``, or keep the version they have.
        """
        if model_version is not None:
            latest = latest.withColumn("model_version", F.lit(model_version))
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RESULT_LOG.fields]
        latest.select(*cols).write.mode("overwrite").parquet(f"{self.results_path}/batch={batch}")

    def quarantine(self, rows: DataFrame, kind: str, batch: str) -> None:
        """Set rows aside under ``kind`` for ``batch`` (replaces that batch's rows)."""
        rows.write.mode("overwrite").parquet(f"{self.quarantine_path(kind)}/batch={batch}")

    # -------------------------------------------------------------- reads

    def _snapshot_rows(self) -> DataFrame:
        snap = self.spark.read.schema(StructType(self.schema.fields[:-1])).parquet(self.snapshot)
        return snap.select(
            *schemas.MESSAGE_COLUMNS,
            F.lit(None).cast("bigint").alias("request_seq"),
            F.lit(SNAPSHOT).alias("part"),
        )

    def stored_rows(self) -> DataFrame:
        """Every stored message row with its ``part`` (batch) column."""
        schema = StructType([*self.schema.fields, StructField("part", StringType())])
        written = self._read(self.messages_path, schema)
        if self.snapshot is None:
            return written
        return self._snapshot_rows().unionByName(written)

    def result_log(self) -> DataFrame:
        schema = StructType([*RESULT_LOG.fields, StructField("batch", StringType())])
        return self._read(self.results_path, schema)

    def quarantined(self, kind: str, schema: StructType) -> DataFrame:
        """Rows set aside under ``kind`` by every batch, with their ``batch``."""
        full = StructType([*schema.fields, StructField("batch", StringType())])
        return self._read(self.quarantine_path(kind), full)

    def max_id(self, excluding: str | None = None) -> int:
        """Largest stored id, not counting batch ``excluding`` (0 when empty).

        Read from the per-batch marks: one small row per batch, not the store.
        """
        schema = StructType(
            [StructField("max_id", LongType()), StructField("n_rows", LongType()), StructField("part", StringType())]
        )
        marks = self._read(self.id_marks_path, schema)
        if self.snapshot is not None and marks.filter(F.col("part") == F.lit(SNAPSHOT)).isEmpty():
            # The snapshot's largest id is computed once and kept as its mark.
            snap = self._snapshot_rows().agg(
                F.max("id").alias("max_id"), F.count(F.lit(1)).alias("n_rows")
            )
            snap.coalesce(1).write.mode("overwrite").parquet(f"{self.id_marks_path}/part={SNAPSHOT}")
            marks = self._read(self.id_marks_path, schema)
        if excluding is not None:
            marks = marks.filter(F.col("part") != F.lit(excluding))
        value = marks.agg(F.max("max_id")).collect()[0][0]
        return int(value) if value is not None else 0

    def near(self, keys: DataFrame, key: str = "id", excluding: str | None = None) -> DataFrame:
        """The stored rows of all files that may hold one of ``keys``: its only column holds
        values of the stored column ``key``, ``id`` or ``request_seq``.

        The key index has one entry per file and block of 1,024 successive keys. Only the names
        of the files found come to the driver.
        """
        schema = StructType([*KEY_BLOCKS.fields, StructField("part", StringType())])
        index = self._read(f"{self.path}/key_blocks", schema)
        if self.snapshot is not None and index.filter(F.col("part") == SNAPSHOT).isEmpty():
            self._index(self.spark.read.schema(self.schema).parquet(self.snapshot), SNAPSHOT)
            index = self._read(f"{self.path}/key_blocks", schema)
        if excluding is not None:
            index = index.filter(F.col("part") != excluding)
        blocks = keys.select(F.shiftright(F.col(keys.columns[0]), BLOCK_BITS).alias(key)).distinct()
        found = index.join(blocks, key, "left_semi").select("file").distinct().collect()
        files = [unquote(row.file) for row in found]
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*files)

    def find(self, ids: DataFrame) -> DataFrame:
        """The stored rows whose ``id`` is among ``ids``."""
        return self.near(ids.select("id")).join(ids.select("id").distinct(), "id", "left_semi")

    def already_stored(self, requests: DataFrame, excluding: str | None = None) -> DataFrame:
        """The ``seq`` values of ``requests`` that another batch already stored.

        Only files that may hold one of them are read. The result holds at most one row per
        request of the batch.
        """
        seqs = requests.select("seq")
        stored = self.near(seqs, "request_seq", excluding).select(F.col("request_seq").alias("seq"))
        return stored.join(seqs, "seq", "left_semi")

    def model_version(self) -> int:
        """The version of the last model that scored the whole store; 0 before the first."""
        newest = self._read(f"{self.path}/model_versions", StructType([StructField("version", IntegerType())]))
        return newest.agg(F.max("version")).first()[0] or 0

    def start_model_version(self, version: int) -> None:
        """Let results that are stored from now on count as those of ``version``."""
        mark = self.spark.createDataFrame([(version,)], "model int").coalesce(1)
        mark.write.mode("overwrite").parquet(f"{self.path}/model_versions/version={version}")

    @property
    def compactions_path(self) -> str:
        return f"{self.path}/result_compactions"

    def _covered_batches(self) -> list[str]:
        """Result batches folded into the newest compaction (none without one)."""
        schema = StructType(
            [StructField("covered", StringType()), StructField("compaction", StringType())]
        )
        manifest = self._read(self.compactions_path, schema)
        newest = manifest.agg(F.max("compaction")).collect()[0][0]
        if newest is None:
            return []
        # Metadata only: one name per result batch.
        rows = manifest.filter(F.col("compaction") == F.lit(newest)).select("covered").collect()
        return [r["covered"] for r in rows]

    def compact_results(self) -> str:
        """Fold every current result batch into one new batch and record which
        batches it covers. Returns the new batch's name."""
        # Metadata only: the names of the batch folders, earlier compactions included.
        covered = sorted(r["batch"] for r in self.result_log().select("batch").distinct().collect())
        schema = StructType([StructField("compaction", StringType())])
        existing = self._read(self.compactions_path, schema).select("compaction").distinct().count()
        name = f"compacted-{existing + 1:06d}"
        latest = self.latest_results().checkpoint(eager=True)
        self.add_results(latest, name)
        manifest = self.spark.createDataFrame([(b,) for b in covered], "covered string")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.compactions_path}/compaction={name}")
        return name

    def latest_results(self, where: Column | None = None) -> DataFrame:
        """The winning result per id over all batches: the newest model's last one.

        Batches folded into the newest compaction are skipped (partition
        pruning on the batch folder); the compacted batch stands in for them.
        With a condition ``where`` on the result log, the winner is found in
        the whole log among the results that fulfil it.
        """
        log = self.result_log().withColumn("model_version", F.coalesce("model_version", F.lit(0)))
        covered = [] if where is not None else self._covered_batches()
        if covered:
            log = log.filter(~F.col("batch").isin(covered))
        if where is not None:
            log = log.filter(where)
        order = F.struct(*[F.col(c) for c in RESULT_ORDER])
        last = F.max_by(F.struct("sentiment", "score", *RESULT_ORDER), order)
        return log.groupBy("id").agg(last.alias("_l")).select("id", "_l.*")

    def messages(self, where: Column | None = None) -> DataFrame:
        """Current messages: stored rows with the latest results applied, or with the
        latest of those results that fulfil ``where``."""
        stored = self.stored_rows().select(*schemas.MESSAGE_COLUMNS)
        return apply_results(stored, self.latest_results(where)).select(*schemas.MESSAGE_COLUMNS)
