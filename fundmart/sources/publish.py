"""Publishing models: layer views and atomically replaced gold tables.

Gold tables are replaced in full, and a reader must never see a half-written
one.  Plain Parquet folders cannot be swapped atomically, so each publication
writes a new immutable version folder ``<root>/<table>/version=<id>`` and only
then adds a row to its commit log, ``<root>/_commits/<table>``.  Every commit
has a folder of its own, so jobs that publish at the same time never share a
writer's temporary files, and readers of one table see only its log.  The current
version of a table is the newest committed one.  A run stopped before its
commit leaves the previous version current; a stopped write leaves an
orphaned folder that no reader looks at.  The commit row can also carry a
watermark (the last raw ``loaded_at`` merged), which incremental jobs use to
resume after a stop.

A version may consist of parts, each a folder of its own: rows are then added
as a further part, or merged into just those parts that they fall in, and the new
version lists the untouched folders again.  A writer that built on a version
can have its commit refused if another one became current meanwhile.

Old versions are kept; removing them is a retention decision left to the
operator.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.session import stored

PART = "part_label"  # folder names of a version's parts

COMMIT_SCHEMA = "table_name string, version string, path string, committed_at timestamp_ntz, watermark timestamp_ntz, parts map<string, string>"
MOST_PARTS = 200  # from here on, added rows are written together with the older ones
CLAIM_MINUTES = 10  # after which a claim without a commit counts as abandoned


class StaleVersion(RuntimeError):
    """Another version became current since the writer read the table."""


def publish_view(df: DataFrame, layer: str, name: str) -> str:
    """Expose a model as the session view ``<layer>_<name>``; the view holds no data.

    Reading it recomputes the model. Spark lists a folder's files once, so
    ``REFRESH TABLE <view>`` makes files that arrived later visible.
    """
    view = f"{layer}_{name}"
    df.createOrReplaceTempView(view)
    return view


def publish_table_name(spark: SparkSession, name: str, paths: list[str]) -> str:
    """Point the catalog view ``gold_<name>`` at a stored version; a reader sees the old one or the new one."""
    view = f"gold_{name}"
    folders = [f"SELECT * FROM parquet.`{path.replace('`', '``')}`" for path in paths]
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(folders)}")
    return view


def new_version_id() -> str:
    """Sortable, unique version id: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Version:
    table_name: str
    version: str
    path: str
    watermark: dt.datetime | None = None
    parts: dict[str, str] | None = None

    @property
    def paths(self) -> list[str]:
        """The folders that hold the rows."""
        return [self.parts[label] for label in sorted(self.parts)] if self.parts else [self.path]


class TableStore:
    """Versioned gold tables under one root folder, with a commit log.

    Tables named in ``sql_names`` can be read in SQL as ``gold_<name>``, which
    every commit points at the new version.
    """

    def __init__(self, spark: SparkSession, root: str, sql_names: Collection[str] = ()):
        self.spark = spark
        self.sql_names = frozenset(sql_names)
        self.root = root.rstrip("/")

    def _commits(self, name: str) -> str:
        return f"{self.root}/_commits/{name}"

    def _log(self, name: str) -> DataFrame | None:
        """The commits of one table, or None if it was never published."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self._commits(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self, name: str) -> Version | None:
        """The newest committed version of a table, or None if it was never published."""
        log = self._log(name)
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return Version(r["table_name"], r["version"], r["path"], r["watermark"], r["parts"])

    def at(self, name: str, watermark: dt.datetime | None) -> Version | None:
        """The newest committed version of ``name`` whose watermark is at most ``watermark``.

        Incremental jobs use it after a restart to take each state table as
        it was when the output table was last committed.
        """
        if watermark is None:
            return None
        log = self._log(name)
        if log is None:
            return None
        rows = (
            log.where(F.col("watermark") <= F.lit(watermark))
            .orderBy(F.col("version").desc())
            .limit(1)
            .collect()
        )
        if not rows:
            return None
        r = rows[0]
        return Version(r["table_name"], r["version"], r["path"], r["watermark"], r["parts"])

    def read(self, name: str) -> DataFrame:
        v = self.current(name)
        if v is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {self.root}")
        return self.open(v)

    def open(self, version: Version) -> DataFrame:
        """The rows of a version, committed or not."""
        return self.spark.read.parquet(*version.paths)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def stage(self, df: DataFrame, name: str) -> Version:
        """Write a new, not yet visible, version of a table."""
        version = new_version_id()
        path = f"{self.root}/{name}/version={version}"
        df.write.mode("errorifexists").parquet(path)
        return Version(name, version, path)

    def stage_append(self, df: DataFrame, name: str, base: Version | None) -> Version:
        """A new version that adds ``df`` to ``base``, whose files are used again."""
        return self.stage_parts(self.stage(df, name), base)

    def stage_parts(self, new: Version, base: Version | None) -> Version:
        """A staged version together with the rows of ``base``."""
        held = (base.parts or {base.version: base.path}) if base else {}
        if len(held) >= MOST_PARTS:
            return self.stage(self.open(base).unionByName(self.open(new)), new.table_name)
        return replace(new, parts={**held, new.version: new.path})

    def stage_merge(
        self, df: DataFrame, name: str, base: Version | None, part: Column, combine: Callable[[DataFrame], DataFrame]
    ) -> Version:
        """A new version with ``df`` merged into ``base``; only parts that ``df`` falls in are written.

        ``part`` names the part of each row and must be the same for all rows that
        ``combine``, applied to old and new rows together, may drop for
        one another.  A base that has no parts yet is written anew once.
        """
        df = stored(df)  # looked at twice
        label = F.coalesce(part.cast("string"), F.lit("none"))
        held = dict(base.parts or {}) if base else {}
        touched = {row[0] for row in df.select(label).distinct().collect()}
        if not touched:
            return replace(base, version=new_version_id()) if base else self.stage(df, name)
        if base is None:
            merged = combine(df)
        elif not held:
            merged = combine(self.open(base).unionByName(df))
        else:
            old = [held[t] for t in sorted(touched) if t in held]
            merged = combine(self.spark.read.parquet(*old).unionByName(df) if old else df)
        version = new_version_id()
        path = f"{self.root}/{name}/version={version}"
        merged.withColumn(PART, label).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        written = self.spark.read.option("inferSchema", "false").parquet(path).select(F.col(PART).cast("string")).distinct().collect()
        return Version(name, version, path, parts={**held, **{w[0]: f"{path}/{PART}={w[0]}" for w in written}})

    def _claim(self, name: str, base: Version | None) -> None:
        """Take the right to follow ``base``; it goes to one writer only."""
        found = self.current(name)
        if (found and found.version) != (base and base.version):
            raise StaleVersion(f"table {name!r} was changed by another writer")
        path_of = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path_of(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        for attempt in count():
            claim = path_of(f"{self.root}/_claims/{name}/{base.version if base else 'first'}-{attempt}")
            if files.createNewFile(claim):
                return
            if files.getFileStatus(claim).getModificationTime() / 1000 > time.time() - 60 * CLAIM_MINUTES:
                raise StaleVersion(f"table {name!r} is being changed by another writer")

    def commit(self, staged: Version, watermark: dt.datetime | None = None, after: Version | None | bool = False) -> Version:
        """Make a staged version the current one by adding its row to the table's commit log.

        With ``after``, the version (None for no table) that the staged one was
        made from, the commit is refused if another version is current by now.
        """
        if after is not False:
            self._claim(staged.table_name, after)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(staged.table_name, staged.version, staged.path, now, watermark, staged.parts)]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.parquet(f"{self._commits(staged.table_name)}/{staged.version}")
        if staged.table_name in self.sql_names:
            publish_table_name(self.spark, staged.table_name, staged.paths)
        return replace(staged, watermark=watermark)

    def replace(self, df: DataFrame, name: str, watermark: dt.datetime | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back."""
        return self.open(self.commit(self.stage(df, name), watermark))
