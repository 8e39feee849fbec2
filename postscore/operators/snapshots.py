"""Tables kept as numbered folders: updates without a table format.

Each write makes a new folder ``v=<n>`` next to the old ones, and readers take
only folders that finished (have ``_SUCCESS``).  A job that dies half way leaves
an unfinished folder that nobody reads, so a re-run is always safe, and nothing
is ever deleted.  A folder holds the whole table (``upsert_latest``,
``replace_groups``), one micro-batch's changes (``append_changes``) or one run's
days of an archive (``archive_days``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, whatever the working folder."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def snapshots(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """(all snapshot numbers, finished snapshot numbers) under ``root``."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return [], []
    seen, done = [], []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            n = int(name[2:])
            seen.append(n)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(n)
    return sorted(seen), sorted(done)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    _, done = snapshots(spark, root)
    return f"{root.rstrip('/')}/v={done[-1]}" if done else None


def next_snapshot(spark: SparkSession, root: str) -> str:
    """The folder that the next write goes to."""
    seen, _ = snapshots(spark, root)
    return f"{root.rstrip('/')}/v={(seen[-1] + 1) if seen else 0}"


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Let readers see a folder that Spark's own writers did not mark."""
    fs, p = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(p).close()


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table as last written; empty before the first write."""
    path = current_snapshot(spark, root)
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)


def latest_rows(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is last by ``order``; at most one row a key and task is shuffled."""
    row, rank = F.struct(*rows.columns), F.struct(*order)
    return rows.groupBy(*key).agg(F.max_by(row, rank).alias("__r")).select("__r.*")


def upsert_latest(updates: DataFrame, root: str, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge rows into the keyed table at ``root``: new keys are inserted, and
    a key's row is replaced when the incoming row is later by ``order``.

    Returns the table as written.
    """
    spark = updates.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    merged = updates.unionByName(read_current(spark, root, updates.schema))
    target = next_snapshot(spark, root)
    latest_rows(merged, keys, order).write.parquet(target)
    return spark.read.schema(updates.schema).parquet(target)


def replace_groups(updates: DataFrame, root: str, column: str, groups: Sequence[str]) -> DataFrame:
    """Write a new snapshot in which the rows of ``groups`` (values of ``column``)
    are those of ``updates``, and rows of other groups are carried over.
    """
    spark = updates.sparkSession
    existing = read_current(spark, root, updates.schema)
    kept = existing.where(~F.coalesce(F.col(column).isin(list(groups)), F.lit(False)))
    target = next_snapshot(spark, root)
    updates.unionByName(kept).write.partitionBy(column).parquet(target)
    return spark.read.schema(updates.schema).parquet(target)


def append_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add the rows that one micro-batch changed; a repeated micro-batch does no harm."""
    rows = batch.withColumn("__batch", F.lit(batch_id).cast("long"))
    rows.write.parquet(next_snapshot(batch.sparkSession, root))


def read_changes(spark: SparkSession, root: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """Per key, the row of the last micro-batch that changed it."""
    _, done = snapshots(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    tagged = T.StructType([*schema.fields, T.StructField("__batch", T.LongType())])
    rows = spark.read.schema(tagged).parquet(*[f"{root.rstrip('/')}/v={n}" for n in done])
    return latest_rows(rows, key, ["__batch"]).drop("__batch")


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of all micro-batches written by ``append_changes``; a repeated micro-batch counts as last written."""
    _, done = snapshots(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    tagged = T.StructType([*schema.fields, T.StructField("__batch", T.LongType()), T.StructField("v", T.IntegerType())])
    folders = [f"{root.rstrip('/')}/v={n}" for n in done]
    rows = spark.read.schema(tagged).option("basePath", root).parquet(*folders)
    last = rows.groupBy("__batch").agg(F.max("v").alias("v"))
    return rows.join(last, ["__batch", "v"]).select(*schema.names)


def archive_days(rows: DataFrame, root: str) -> DataFrame:
    """Add rows to an archive in folders by ``day`` and ``source``, and return the whole archive.

    A day's rows are those of the last run that wrote the day.  The folder name
    cannot tell an empty source from a missing one, so the files keep the value too.
    """
    spark = rows.sparkSession
    rows.withColumn("source_value", F.col("source")).write.partitionBy("day", "source").parquet(next_snapshot(spark, root))
    columns = [f for f in rows.schema.fields if f.name not in ("day", "source")]
    stored = T.StructType(
        [
            *columns,
            T.StructField("source_value", rows.schema["source"].dataType),
            T.StructField("v", T.IntegerType()),
            T.StructField("day", T.DateType()),
            T.StructField("source", T.StringType()),
        ]
    )
    _, done = snapshots(spark, root)
    folders = [f"{root.rstrip('/')}/v={n}" for n in done]
    archive = spark.read.schema(stored).option("basePath", root).parquet(*folders)
    last = archive.groupBy("day").agg(F.max("v").alias("v"))
    current = archive.join(last, ["day", "v"]).withColumn("source", F.col("source_value"))
    return current.select(*rows.columns)


def _parts(spark: SparkSession, root: str) -> dict[int, str]:
    """The last finished folder of each part; parts are folders ``part=<n>`` within the numbered ones."""
    found = {}
    for n in snapshots(spark, root)[1]:
        fs, folder = _fs(spark, f"{root.rstrip('/')}/v={n}")
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("part="):
                found[int(name[5:])] = status.getPath().toString()
    return found


def read_parts(spark: SparkSession, root: str, schema: T.StructType, parts: Sequence[int] | None = None) -> DataFrame:
    """A table kept in parts, or some of its parts, each as last written by ``write_parts``."""
    folders = [path for part, path in _parts(spark, root).items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, root: str) -> None:
    """Write the parts that ``rows`` holds whole, numbered by the column ``part``; other parts stay untouched."""
    rows.repartition("part").write.partitionBy("part").parquet(next_snapshot(rows.sparkSession, root))
