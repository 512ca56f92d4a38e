"""Reading sources and storing built tables.

``scan_table`` reads one raw source table. ``TableStore`` keeps built models as
Parquet under one root, one folder per table:

* A full rebuild (``overwrite``) writes a *new version folder* and readers take
  the newest complete one (the folder holding ``_SUCCESS``). A failed rebuild
  therefore never destroys the table it was replacing, and a job may rebuild a
  table from its own previous contents: the read and the write touch different
  folders.
* ``append`` adds a *batch folder* to the newest version. Readers see a batch
  once it is complete, so a stop halfway leaves nothing to tidy up. A batch
  with a name of its own is added only once, however often it is tried.
* ``overwrite_partitions`` replaces only the partitions present in the new
  rows (dynamic partition overwrite), for tables stored by day or by bucket.
* ``publish`` notes which folders make up every table at one moment.
  ``published`` reads the tables of the latest such note, so readers get one
  complete build while the next one is being written.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources.schemas import SPECS, typed_table

# v000002 is a version of a table, v000002-NAME.3 the third try to append the batch NAME to it.
_FOLDER = re.compile(r"^v(\d{6})(?:-(.+)\.(\d+))?$")

# Table that holds one version per published build: the folders of every table.
_BUILDS = "_builds"


def scan_table(spark: SparkSession, root: str, name: str, typed: bool = True) -> DataFrame:
    """Read the raw source ``name`` stored as ``<root>/<name>.parquet``.

    With ``typed`` the declared columns and types are applied, so a source that
    gains a column upstream still yields the declared schema.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if typed and name in SPECS:
        df = typed_table(df, SPECS[name])
    return df


class HadoopFS:
    """Minimal access to the Hadoop file system of a path (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        path = self._jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path, fs = self._path(p)
        return bool(fs.exists(path))

    def children(self, p: str) -> list[str]:
        path, fs = self._path(p)
        if not fs.exists(path):
            return []
        return [st.getPath().getName() for st in fs.listStatus(path)]

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._path(src)
        d, _ = self._path(dst)
        return bool(fs.rename(s, d))

    def set_modified(self, p: str, millis: int) -> None:
        path, fs = self._path(p)
        fs.setTimes(path, int(millis), -1)

    def mkdirs(self, p: str) -> None:
        path, fs = self._path(p)
        fs.mkdirs(path)

    def remove(self, p: str) -> None:
        path, fs = self._path(p)
        fs.delete(path, True)


class TableStore:
    """Parquet tables under ``root``, each in versioned folders (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFS(spark)
        self._made: set[str] = set()  # folders written by this object, the only ones it may remove
        self._schemas: dict[tuple[str, ...], StructType] = {}  # of folders read before, whose files are not asked again

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, name: str) -> dict[str, tuple[int, str | None]]:
        """Version and batch name of every folder of a table, incomplete ones too."""
        found = {child: _FOLDER.match(child) for child in self._fs.children(self.table_dir(name))}
        return {child: (int(m.group(1)), m.group(2)) for child, m in sorted(found.items()) if m}

    def _complete(self, name: str) -> dict[str, str | None]:
        """The folders that make up a table now, with the names of their batches."""
        done = {
            f: held for f, held in self._folders(name).items() if self._fs.exists(f"{self.table_dir(name)}/{f}/_SUCCESS")
        }
        newest = max((version for version, _ in done.values()), default=None)
        return {f: batch for f, (version, batch) in done.items() if version == newest}

    def paths(self, name: str) -> list[str]:
        """The folders that make up a table now; none if it isn't stored yet."""
        return [f"{self.table_dir(name)}/{f}" for f in self._complete(name)]

    def exists(self, name: str) -> bool:
        return bool(self.paths(name))

    def read(self, name: str) -> DataFrame:
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self._read(paths)

    def _read(self, paths: list[str]) -> DataFrame:
        known = self._schemas.get(tuple(paths))
        if known is not None:
            return self.spark.read.schema(known).parquet(*paths)
        rows = self.spark.read.parquet(*paths)
        self._schemas[tuple(paths)] = rows.schema
        return rows

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def publish(self, names: Iterable[str]) -> None:
        """Let readers of ``published`` switch to the present state of the tables ``names``, all at once."""
        rows = [(name, f"{name}/{folder}") for name in names for folder in self._complete(name)]
        self.overwrite(_BUILDS, self.spark.createDataFrame(rows, "table_name string, folder string").coalesce(1))

    def published(self) -> Mapping[str, DataFrame]:
        """The tables of the latest published build, whatever is written meanwhile."""
        folders: dict[str, list[str]] = {}
        for row in self.read(_BUILDS).collect():  # one row per folder of a build
            folders.setdefault(row.table_name, []).append(f"{self.root}/{row.folder}")
        return {name: self._read(paths) for name, paths in folders.items()}

    def note(self, run: str, name: str) -> None:
        """Note that the build named ``run`` has written ``name``."""
        self._fs.mkdirs(f"{self.root}/_runs/{run}/{name}")

    def noted(self, run: str, name: str) -> bool:
        return self._fs.exists(f"{self.root}/_runs/{run}/{name}")

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Fully rebuild ``name`` as a new version; returns the version folder."""
        newest = max((version for version, _ in self._folders(name).values()), default=0)
        path = f"{self.table_dir(name)}/v{newest + 1:06d}"
        self._made.add(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def batch_path(self, name: str, batch: str | None = None) -> str | None:
        """The folder that the next try to append ``batch`` writes; None if the table holds that batch."""
        held = self._complete(name)
        if batch is not None and (batch in held.values() or self.noted(f"batches-{name}", batch)):
            return None
        version = max((self._folders(name)[f][0] for f in held), default=1)
        batch = batch or f"{sum(b is not None for b in held.values()) + 1:06d}"
        tries = [f for f, (_, b) in self._folders(name).items() if b == batch]
        return f"{self.table_dir(name)}/v{version:06d}-{batch}.{len(tries) + 1}"

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> None:
        """Add rows to the newest version, creating the table on first use.

        Readers see all rows of a batch or none. Nothing happens if the table already holds a batch of the name ``batch``.
        """
        path = self.batch_path(name, batch)
        if path is not None:
            self._made.add(path)
            df.write.mode("errorifexists").parquet(path)

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows of a table by what ``change`` makes of them; its batches still count as added."""
        for batch in filter(None, self._complete(name).values()):
            self.note(f"batches-{name}", batch)
        self.overwrite(name, change(self.read(name)))

    def remove_older(self, name: str) -> list[str]:
        """Remove the folders of a table that its present state doesn't use, if this object wrote them.

        Folders of earlier runs are never touched. They are returned, for their owner to remove.
        """
        used = set(self.paths(name))
        older = [path for f in self._folders(name) if (path := f"{self.table_dir(name)}/{f}") not in used]
        for path in self._made.intersection(older):
            self._fs.remove(path)
        return [path for path in older if path not in self._made]

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> str:
        """Replace only the partitions that ``df`` holds rows for."""
        paths = self.paths(name)
        if not paths:
            return self.overwrite(name, df, partition_by)
        path = paths[0]
        self._schemas.clear()  # the folder's files change
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
        return path


def materialize_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Fully rebuild ``name`` in ``store`` and return the stored rows."""
    store.overwrite(name, df)
    return store.read(name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view without storing rows."""
    df.createOrReplaceTempView(name)
    return df


def publish_views(store: TableStore) -> list[str]:
    """Make the latest published build readable in SQL: one temporary view per table. Returns their names."""
    tables = store.published()
    for name, df in tables.items():
        materialize_view(df, name)
    return list(tables)
