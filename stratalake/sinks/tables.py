"""Table writes and catalog registration for the layered lake.

Tables are Parquet folders registered by name in Spark's catalog.  Batch
tables are partitioned by ``batch_year``/``batch_month`` so a reload replaces
exactly one batch's folder and readers prune to the batches they ask for.

Notes on the write modes used here:

* A batch is replaced by overwriting its folder; even an empty result writes
  a schema-only file, so the batch reads back as empty rather than stale.
* Several batches are written in one job with dynamic partition overwrite
  (only the partitions present in the data are replaced); requested batches
  that produced no rows are then emptied one by one.
* After files change under a registered name, its partitions are recovered
  and its cached file listing refreshed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = ["batch_year", "batch_month"]
Batch = tuple[int, int]


def batch_path(root: str, batch: Batch) -> str:
    return f"{root.rstrip('/')}/batch_year={batch[0]}/batch_month={batch[1]}"


def batch_key():
    """yyyymm as one int, so a set of batches is a single IN list."""
    return F.col("batch_year") * 100 + F.col("batch_month")


def batch_filter(batches: list[Batch]):
    """Predicate selecting the given batches.

    The plain conditions on year and month reach the scan, of partitions and
    of ordinary columns alike; the combined key settles pairs of them.  Single
    IN lists (not a chain of ORs) keep planning cheap.
    """
    return (F.col("batch_year").isin(sorted({y for y, _ in batches})) & F.col("batch_month").isin(sorted({m for _, m in batches}))
            & batch_key().isin([y * 100 + m for y, m in batches]))


def per_batch_counts(batches: list[Batch], prefix: str) -> list:
    """One ``count_if`` per batch, for observed metrics of a single pass."""
    key = batch_key()
    return [F.count_if(key == y * 100 + m).alias(f"{prefix}_{y}_{m}") for y, m in batches]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, through the Hadoop file system the session uses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Replaces a folder with Parquet files in the given compression."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def overwrite_batches(df: DataFrame, root: str, batches: list[Batch],
                      observations: list[Observation] | None = None) -> dict[Batch, int]:
    """Replaces the given batches of a batch-partitioned folder in one job.

    Returns the rows written per batch (from metrics observed during the
    write, so the data is not read twice).  Batches without rows are emptied
    afterwards, so a batch never keeps rows of an earlier run.
    """
    obs = Observation("written")
    counted = df.where(batch_filter(batches)).observe(obs, F.count(F.lit(1)).alias("all"),
                                                      *per_batch_counts(batches, "n"))
    (counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*BATCH).parquet(root))
    metrics = obs.get
    written = {(y, m): int(metrics[f"n_{y}_{m}"]) for y, m in batches}
    empty_schema = df.drop(*BATCH).schema
    spark = df.sparkSession
    for b, n in written.items():
        if n == 0:
            spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(batch_path(root, b))
    return written


def create_schema(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}`")


def register_table(spark: SparkSession, table: str, path: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet") -> None:
    """Gives existing files a table name; repeating it does nothing.

    A name that points elsewhere is re-pointed (dropping a table registered
    over a location removes only the catalog entry, never the files).  The
    partitions found under the location are recovered and the listing
    refreshed, so the name reads exactly what is stored.
    """
    namespace = table.split(".")[0] if "." in table else None
    if namespace:
        create_schema(spark, namespace)
    if not registered_at(spark, table, path):
        # One file may lack columns that were added later, so the schema is that of all stored files.
        schema = spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING {fmt} {partitioned} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString())


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def registered_at(spark: SparkSession, table: str, path: str) -> bool:
    """Whether a name is in the catalog and stands for the files under ``path``."""
    if not spark.catalog.tableExists(table):
        return False
    return (_location(spark, table) or "").rstrip("/") == _qualified(spark, path).rstrip("/")


def type_conflicts(incoming: T.StructType, existing: T.StructType) -> list[str]:
    """Columns present on both sides with different types (nullability ignored)."""
    have = {f.name: f.dataType for f in existing.fields}
    return [f"{f.name}: {have[f.name].simpleString()} vs {f.dataType.simpleString()}"
            for f in incoming.fields if f.name in have and have[f.name] != f.dataType]


def overwrite_table(spark: SparkSession, df: DataFrame, table: str, path: str) -> None:
    """Replaces all rows of a small table and keeps its schema.

    A missing, extra or retyped column compared with the stored table is an
    error, raised before anything is written.
    """
    if path_exists(spark, path):
        stored = spark.read.parquet(path).schema
        extra = [c for c in df.columns if c not in stored.names]
        missing = [c for c in stored.names if c not in df.columns]
        conflicts = type_conflicts(df.schema, stored)
        if extra or missing or conflicts:
            raise ValueError(f"{table}: schema differs from the stored table: extra={extra} missing={missing} types={conflicts}")
    df.write.mode("overwrite").parquet(path)
    register_table(spark, table, path)


def align_to_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns in the table's order; columns the batch lacks become typed nulls."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in schema.fields])


def load_batches(spark: SparkSession, df: DataFrame, table: str, path: str, batches: list[Batch],
                 mode: str = "replace") -> dict[Batch, int]:
    """Adds batches to a batch-partitioned table, creating and registering it on first load.

    * ``replace`` (default) swaps each loaded batch, so loading twice doubles nothing;
      ``append`` adds the rows again.
    * If the catalog has lost the name while files exist, or the name stands
      for other files, the table is registered over its own files first; the
      root is never overwritten, nor are the other files touched.
    * Types of shared columns are checked before anything is written; a
      conflict raises.  New columns are added to the registered table and
      read as null in earlier batches; columns the batch lacks are written
      as null.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    known = registered_at(spark, table, path)
    if not known and path_exists(spark, path):
        register_table(spark, table, path, BATCH)
        known = True
    if known:
        existing = spark.table(table).schema
        conflicts = type_conflicts(df.schema, existing)
        if conflicts:
            raise TypeError(f"{table}: column types conflict: {conflicts}")
        new_cols = [f for f in df.schema.fields if f.name not in existing.names]
        if new_cols:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
            existing = spark.table(table).schema
        df = align_to_table(df, existing)
    data_cols = [c for c in df.columns if c not in BATCH]
    df = df.select(*data_cols, *BATCH)
    if mode == "replace":
        written = overwrite_batches(df, path, batches)
    else:
        obs = Observation("appended")
        counted = df.where(batch_filter(batches)).observe(obs, *per_batch_counts(batches, "n"))
        counted.write.mode("append").partitionBy(*BATCH).parquet(path)
        written = {(y, m): int(obs.get[f"n_{y}_{m}"]) for y, m in batches}
    if known:  # the other batches are in the catalog already
        parts = " ".join(f"PARTITION (batch_year = {y}, batch_month = {m})" for y, m in batches)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
        spark.catalog.refreshTable(table)
    else:
        register_table(spark, table, path, BATCH)
    return written
