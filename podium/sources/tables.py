"""Parquet tables and zone folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Path of table ``name`` stored as ``<root>/<name><suffix>``."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(root, name, suffix))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` ended well: its commit marker is there."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _versions(spark: SparkSession, path: str, start: str = "version-") -> list[str]:
    """Names of the versions in a zone folder, or of other folders that begin with ``start``, complete or not, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(n for n in names if n.startswith(start))


def write_zone(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the newest version of the zone folder ``path`` and give that version's folder.

    Readers (:func:`read_zone`) see it once it is complete; if the write
    fails, they go on with the version before. Older versions stay until
    their owner removes them. An empty result still writes its schema.
    ``partition_by`` gives one sub-folder per value so readers of one value
    scan only its files.
    """
    before = _versions(df.sparkSession, path)
    number = int(before[-1].split("-")[1]) + 1 if before else 1
    version = f"{path}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def side_by_side(spark: SparkSession, step: Callable[[str], object], tables: Iterable[str]) -> None:
    """Run ``step`` for each table at the same time, so that one table's tasks fill the cores that another's last tasks leave idle.

    Ends when all have ended, and fails if one failed.
    """
    names = list(tables)
    with ThreadPoolExecutor(len(names)) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(step), name) for name in names]
    for run in runs:
        run.result()


def _newest(spark: SparkSession, path: str) -> tuple[str | None, list[str]]:
    """Folder of the newest complete version of a zone, if it has any, and those of complete additions to it."""
    names = (v for v in reversed(_versions(spark, path)) if is_complete(spark, f"{path}/{v}"))
    version = next(names, None)
    if version is None:
        return None, []
    added = _versions(spark, path, f"added-{version}-")
    return f"{path}/{version}", [f"{path}/{a}" for a in added if is_complete(spark, f"{path}/{a}")]


def zone_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that :func:`read_zone` reads now: the newest complete version and the additions to it, if there are any."""
    version, added = _newest(spark, path)
    return [version, *added] if version else []


def read_zone(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a zone folder with all additions to it, or the folder itself if it has no versions."""
    version, added = _newest(spark, path)
    if not added:
        return spark.read.parquet(version or path)
    rows = spark.read.parquet(version)
    return rows.unionByName(spark.read.parquet(*added).select(*(F.col(f"`{c}`") for c in rows.columns)))


def add_to_zone(df: DataFrame, path: str) -> None:
    """Add rows to the newest complete version of the zone ``path``; readers see all of them or none.

    No row there is written again. ``df`` may have more columns than the
    zone, for :func:`read_additions`. A new version starts without additions.
    """
    version, _ = _newest(df.sparkSession, path)
    if version is None:
        raise ValueError(f"{path} has no complete version to add to")
    df.write.parquet(f"{path}/added-{version.rsplit('/', 1)[1]}-{uuid.uuid4().hex[:8]}")


def read_additions(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows added to the newest version of the zone ``path``, with all their columns; None if there are none."""
    _, added = _newest(spark, path)
    return spark.read.parquet(*added) if added else None


def append_zone(df: DataFrame, path: str) -> None:
    """Append ``df`` as Parquet files to ``path``."""
    df.write.mode("append").parquet(path)
