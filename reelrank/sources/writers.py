"""Writers for published tables: versioned folders, overwrites and CSV.

A published table is a folder of complete versions, ``<root>/version-<n>``.
A version counts once Spark's job commit has written its ``_SUCCESS`` marker,
so readers switch to a new version at once, and a failed write leaves the
previous version readable. No job ever overwrites the data it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import work_path

VERSION_PREFIX = "version-"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: what follows starts from files that survive lost
    executors, and never repeats the work behind them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_versions(spark: SparkSession, root: str, committed_only: bool = True) -> list[int]:
    """Version numbers below ``root``, ascending; committed ones by default."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        suffix = name[len(VERSION_PREFIX):]
        if not suffix.isdigit():
            continue
        if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(suffix))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    """Folder of version ``version`` below ``root``."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:010d}"


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None."""
    versions = list_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (``_SUCCESS``)."""
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def _claim_version(spark: SparkSession, root: str) -> int:
    """The next version number below ``root``, taken by this writer alone: of
    several writers, only one can create a number's marker file."""
    existing = list_versions(spark, root, committed_only=False)
    version = (existing[-1] + 1) if existing else 1
    while True:
        marker, fs = _fs(spark, f"{root.rstrip('/')}/_claims/{version:010d}")
        if fs.createNewFile(marker):
            return version
        version += 1


def mark_committed(spark: SparkSession, path: str) -> None:
    """Declare a version complete whose writer leaves no marker itself."""
    marker, fs = _fs(spark, f"{path}/_SUCCESS")
    fs.createNewFile(marker)


def new_version_path(spark: SparkSession, root: str) -> str:
    """The folder of a version that this writer alone may write."""
    return version_path(root, _claim_version(spark, root))


def publish_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as a new complete version below ``root``; return its path.

    Without ``version`` the next number after every existing one is taken.
    A given ``version`` (such as a streaming batch id) that is already
    committed is left as it is, which makes replays idempotent.
    """
    spark = df.sparkSession
    if version is None:
        version = _claim_version(spark, root)
    path = version_path(root, version)
    if is_committed(spark, path):
        return path
    df.write.mode("overwrite").parquet(path)
    return path


class VersionedTable:
    """A published table together with the versions that this object wrote.

    Every publishing writes a complete table, so old versions pile up until
    ``remove_superseded`` is called. It deletes only what this object wrote:
    versions of other writers and of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._written: set[int] = set()

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next complete version; return its number."""
        version = _claim_version(self.spark, self.root)
        publish_version(df, self.root, version)
        self._written.add(version)
        return version

    def remove_superseded(self) -> list[int]:
        """Delete own versions older than the newest complete one; return their numbers."""
        old = [v for v in list_versions(self.spark, self.root)[:-1] if v in self._written]
        for version in old:
            path, fs = _fs(self.spark, version_path(self.root, version))
            fs.delete(path, True)
        return old


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed version of a published table, or None."""
    path = latest_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def replace_table(df: DataFrame, path: str) -> str:
    """Publish ``df`` as the table's newest version below ``path``; return where it lies.

    A rerun replaces what readers see and never doubles it, and earlier versions
    stay for those who still read them.
    """
    return publish_version(df, path)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> str:
    """UTF-8 CSV with a header row as the newest version below ``path``; return
    its folder. Quotes inside fields are doubled.

    Leading and trailing blanks are written as they are (Spark trims them on
    write by default), so text fields read back unchanged.
    """
    target = version_path(path, _claim_version(df.sparkSession, path))
    df.write.options(**CSV_OPTIONS).csv(target)
    return target


# Marker the CSV parser substitutes for an unquoted empty field on read. An
# unquoted empty field is a NULL (the writer's default), while a quoted empty
# field ("") stays an empty string; with Spark's default the two collapse.
_CSV_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by ``export_csv``: NULL and '' stay distinct."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("nullValue", _CSV_NULL_MARKER)
            .option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))


def append_json(df: DataFrame, path: str) -> str:
    """Append records to a JSON Lines dataset (one object per line)."""
    df.write.mode("append").json(path)
    return path


def read_json_records(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    """Read JSON Lines, or a JSON array file with ``multi_line=True``."""
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a pretty-printed JSON array file as one row per element."""
    return read_json_records(spark, path, schema, multi_line=True)
