"""Where jobs keep their tables and intermediate results.

A :class:`TableStore` is a root folder on a shared filesystem (HDFS, an object store, or a
local folder in tests) holding one folder per table. Every write of a table goes to a new
version folder inside it, and the newest complete version is the table: jobs that write the
same table at the same time do not disturb each other, and readers never see half a table.
Bucketed versions are registered in the session catalog as external tables, so their layout is
known to the planner and joins on the bucket key need no shuffle.

A load adds rows to several tables without writing them anew: its rows lie beside the version that
they add to, and all of them count from the moment that the load's report is stored.

Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir``; only where that is unset is a folder under the store root used.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse only when none is named."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: the server side owns the checkpoint folder setting.
        return spark.conf.get("spark.checkpoint.dir", None) or _join(warehouse_root(spark), "_checkpoints")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's working files."""
    base = ensure_checkpoint_dir(spark)
    return _join(base, f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Like a checkpoint this cuts the lineage: a lost executor costs no recomputation, and later steps
    all see the same rows. The planner also learns their size. The folder goes when the Spark
    application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    remove_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Have Hadoop delete ``path``, a folder that this application made, when it ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


@contextmanager
def _with_setting(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _open_folders(spark: SparkSession, n: int) -> AbstractContextManager[None]:
    """Let each task write to ``n`` folders at a time."""
    return _with_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", n)


def one_file_a_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Let no task read several files, so that its rows come in the order in which they were stored."""
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return _with_setting(spark, "spark.sql.files.openCostInBytes", most)


def holds_rows(spark: SparkSession, path: str) -> bool:
    """Whether a job has written anything to the folder ``path`` yet. A folder that cannot be looked
    at is an error, not an empty one."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(target) and any(f.getPath().getName()[0] not in "_." for f in fs.listStatus(target))


#: More folders than a task has days to write.
OPEN_FOLDERS = 10_000

#: How Parquet lays out plain tables. The fact names the songs of a title again for each of its plays, and
#: these lists may be thousands of songs long: only large pages and dictionaries show that they repeat.
#: The second version of the format stores ascending keys as differences.
REPEATING_ROWS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.page.size": 4 << 20,
    "parquet.page.row.count.limit": 1 << 20,
    "parquet.dictionary.page.size": 16 << 20,
}

#: Versions that this process wrote, oldest first, by table folder.
_WRITTEN: dict[str, list[str]] = {}
#: What this process added to them, by version folder.
_ADDED: dict[str, list[str]] = {}

#: The folder of rows beside a version is named after the version and the load, with this between.
_BESIDE = "--"
_LOADS = "_loads"


def _stamp(kind: str) -> str:
    """A new name; names of one kind sort by time."""
    return f"{kind}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:10]


class TableStore:
    """Named tables under one root folder, written with an explicit physical layout.

    Each store registers its tables in its own catalog database (named after the root), so
    two stores can hold tables of the same name without one shadowing the other.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = (root or _join(warehouse_root(spark), "starmart")).rstrip("/")
        self.database = database or f"starmart_{_digest(self.root)}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, root: str | None = None) -> TableStore:
        """The store for tables built from one source folder: ``root`` when given, else a
        folder of the warehouse named after the source, so builds from different sources
        never replace or merge into each other's tables."""
        if root:
            return cls(spark, root)
        name = source.rstrip("/").split("/")[-1] or "source"
        safe = "".join(ch if ch.isalnum() else "_" for ch in name)
        return cls(spark, _join(warehouse_root(spark), "starmart", f"{safe}-{_digest(source)}"))

    def job_folder(self, job: str, files: Sequence[str]) -> str:
        """Where a job that reads ``files`` keeps its progress: the same folder in every run, so that a
        run after a stop resumes. A file that was replaced is new input, with a folder of its own."""
        states = []
        for file in files:
            fs, target = self._folder(file)
            status = fs.getFileStatus(target)
            states.append(f"{file} {status.getLen()} {status.getModificationTime()}")
        return _join(self.root, "_jobs", f"{job}-{_digest(' '.join(states))}")

    def _folder(self, path: str):
        """Hadoop's filesystem and path object for ``path``."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def _children(self, path: str) -> list[str]:
        fs, target = self._folder(path)
        return sorted(f.getPath().getName() for f in fs.listStatus(target) if f.isDirectory()) if fs.exists(target) else []

    def path(self, name: str) -> str | None:
        """The folder of the newest complete version of table ``name``."""
        for version in reversed(self._children(_join(self.root, name))):
            if _BESIDE not in version and self._is_complete(_join(self.root, name, version)):
                return _join(self.root, name, version)
        return None

    def _parts(self, name: str) -> list[str]:
        """The folders that make up table ``name``: its newest version and what loads added to it."""
        path = self.path(name)
        if path is None:
            raise ValueError(f"{self.root} holds no table {name}")
        folder, beside = _join(self.root, name), path.split("/")[-1] + _BESIDE
        added = [c for c in self._children(folder) if c.startswith(beside)]
        return [path, *(_join(folder, c) for c in added if self._is_complete(_join(self.root, _LOADS, c[len(beside) :])))]

    def _is_complete(self, path: str) -> bool:
        fs, done = self._folder(_join(path, "_SUCCESS"))
        return fs.exists(done)

    def _new_version(self, name: str) -> str:
        """A folder for the next version of ``name``. Of the versions that this process wrote,
        the last two stay, for readers of the one before; older ones are removed."""
        path = _join(self.root, name, _stamp("v"))
        written = _WRITTEN.setdefault(_join(self.root, name), [])
        written.append(path)
        self._remove_written(name, keep=3)
        return path

    def _remove_written(self, name: str, keep: int) -> None:
        written = _WRITTEN.get(_join(self.root, name), [])
        while len(written) > keep:
            path = written.pop(0)
            for part in [path, *_ADDED.pop(path, [])]:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._registered(part)}")
                fs, folder = self._folder(part)
                fs.delete(folder, True)

    def remove_older_versions(self, name: str) -> list[str]:
        """Remove every version of ``name`` before the newest, as far as this process wrote them.
        Returns the folders of older versions that others wrote, which are left alone."""
        self._remove_written(name, keep=1)
        newest = self.path(name).split("/")[-1]
        return [_join(self.root, name, c) for c in self._children(_join(self.root, name)) if not c.startswith(newest)]

    def _registered(self, path: str) -> str:
        """The catalog name of a bucketed version."""
        name, version = path.split("/")[-2:]
        return f"{self.database}.{name}_{version.replace('-', '_')}"

    def write(
        self,
        df: DataFrame,
        name: str,
        *,
        bucket_by: str | None = None,
        buckets: int | None = None,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        as_it_comes: bool = False,
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table.

        ``bucket_by`` stores rows with equal keys together (hash buckets registered in the
        catalog, one file per bucket and writer); ``sort_by`` orders rows inside each bucket
        or file; ``partition_by`` writes one folder per value. Tables without buckets are
        plain Parquet folders, found again by path. Spark sorts the rows of a task by folder;
        ``as_it_comes`` keeps the folders of a task open instead, so rows stay in their order.
        """
        path = self._new_version(name)
        if bucket_by:
            n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            # One shuffle into the bucket layout, so each task writes one file per bucket.
            writer = df.repartition(n, bucket_by).write.bucketBy(n, bucket_by)
            if sort_by:
                writer = writer.sortBy(*sort_by)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.format("parquet").option("path", path).saveAsTable(self._registered(path))
            return self.read(name)
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        writer = out.write.options(**REPEATING_ROWS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with _open_folders(self.spark, OPEN_FOLDERS) if as_it_comes else nullcontext():
            writer.parquet(path)
        if partition_by and not self._children(path):
            # Without any row there is no folder and no file, so an empty one keeps the columns.
            self.spark.createDataFrame([], df.schema).write.mode("append").parquet(path)
        return self.read(name)

    def reset_table(self, name: str, schema) -> DataFrame:
        """Full refresh of one table: replace it with an empty table of ``schema``."""
        return self.write(self.spark.createDataFrame([], schema), name)

    def insert_select(self, df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
        """Append the rows of ``df`` to table ``name``, its columns taken by position into
        the listed ``columns``; table columns not listed are NULL."""
        target = self.read(name)
        renamed = df.toDF(*columns)
        filled = renamed.select(
            *[
                (F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.schema.fields
            ]
        )
        path = self.path(name)
        if self.spark.catalog.tableExists(self._registered(path)):
            filled.write.insertInto(self._registered(path))
        else:
            filled.write.mode("append").partitionBy(*self._partition_columns(path)).parquet(path)
        return self.read(name)

    def _partition_columns(self, path: str) -> list[str]:
        """The columns that a version's folders are named after, outermost first."""
        columns = []
        while named := [c for c in self._children(path) if "=" in c]:
            columns.append(named[0].split("=")[0])
            path = _join(path, named[0])
        return columns

    def write_distributed(self, df: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
        """Store rows with equal ``key`` together: hash buckets on ``key``, sorted inside."""
        return self.write(df, name, bucket_by=key, buckets=buckets, sort_by=[key])

    def write_sorted(self, df: DataFrame, name: str, key: str, partitions: int | None = None) -> DataFrame:
        """Store rows in ``key`` order: range partitions (split by sampling, so a common key
        value does not make one huge file) each sorted by ``key``."""
        n = partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.write(df.repartitionByRange(n, key), name, sort_by=[key])

    def replace_partitions(
        self, df: DataFrame, name: str, partition_by: Sequence[str], covered: Sequence[Sequence[object]] = ()
    ) -> None:
        """Overwrite only the partitions of ``name`` that ``df`` has rows for, and empty those
        of the ``covered`` value lists that it has none for; other partitions keep their files."""
        path = self.path(name)
        if path is None:
            self.write(df, name, partition_by=partition_by)
            return
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        for values in covered:
            here = df
            for column, value in zip(partition_by, values):
                here = here.where(F.col(column).eqNullSafe(F.lit(value)))
            folder = _join(path, *(f"{c}={v}" for c, v in zip(partition_by, values)))
            fs, target = self._folder(folder)
            if fs.exists(target) and here.isEmpty():
                here.drop(*partition_by).write.mode("overwrite").parquet(folder)

    def _read_part(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        """One folder of a table. Where a table is partitioned, a part without rows has no files to
        tell its ``schema``."""
        if self.spark.catalog.tableExists(self._registered(path)):
            return self.spark.table(self._registered(path))
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def read(self, name: str) -> DataFrame:
        first, *added = self._parts(name)
        table = self._read_part(first)
        return reduce(DataFrame.unionByName, [self._read_part(path, table.schema) for path in added], table)

    def exists(self, name: str) -> bool:
        return self.path(name) is not None


class Load(TableStore):
    """Rows to add to several tables of ``store`` at once.

    It is written to like a store, with the layout of the tables, but what it writes lies beside
    their newest versions and belongs to them only after :meth:`commit`. A load that was stopped
    before has no effect; so has one whose tables were replaced in the meantime.
    """

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root, store.database)
        self.store = store
        self.load = _stamp("l")

    def _new_version(self, name: str) -> str:
        version = self.store.path(name)
        _ADDED.setdefault(version, []).append(self._parts(name)[0])
        return self._parts(name)[0]

    def _parts(self, name: str) -> list[str]:
        return [self.store.path(name) + _BESIDE + self.load]

    def read(self, name: str) -> DataFrame:
        """What this load adds to table ``name``."""
        return self._read_part(*self._parts(name), self.store.read(name).schema)

    def commit(self, report: DataFrame) -> DataFrame:
        """Store ``report``, from which moment all rows of the load count, and return it."""
        path = _join(self.root, _LOADS, self.load)
        report.write.parquet(path)
        return self.spark.read.parquet(path)
