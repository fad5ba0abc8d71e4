"""Tables stored as numbered, immutable Parquet snapshots.

A table is a folder of snapshot folders ``snap-<seq>-<token>``. A
writer always creates a new snapshot; Spark's committer writes ``_SUCCESS`` into
it only when every task has committed. A reader takes the highest-numbered
snapshot that has ``_SUCCESS``. So readers never see a half-written table or
old and new rows mixed, and a job stopped midway and run again simply commits
a later snapshot with the same rows. Nothing is deleted: a snapshot that was
never committed is ignored, and old snapshots stay readable for audit.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_SNAP = re.compile(r"^snap-(\d{9})-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _snapshots(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """(seq, name, committed) of every snapshot folder, by seq."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _SNAP.match(name)
        if not m or not status.isDirectory():
            continue
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        found.append((int(m.group(1)), name, done))
    return sorted(found)


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    committed = [s for s in _snapshots(spark, path) if s[2]]
    return f"{path.rstrip('/')}/{committed[-1][1]}" if committed else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return latest_snapshot(spark, path) is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the latest committed snapshot of the table at `path`."""
    snap = latest_snapshot(spark, path)
    if snap is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return spark.read.parquet(snap)


def replace_table(df: DataFrame, path: str) -> str:
    """Write df as the new latest snapshot of the table at `path`; returns the snapshot path."""
    spark = df.sparkSession
    snaps = _snapshots(spark, path)
    seq = (snaps[-1][0] + 1) if snaps else 1
    snap = f"{path.rstrip('/')}/snap-{seq:09d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(snap)
    return snap


def replace_tables(tables: dict[str, DataFrame]) -> None:
    """Replace several tables, by path, together: all are written in full before the first becomes visible."""
    ready = []
    for path, df in tables.items():
        spark, seq = df.sparkSession, (_snapshots(df.sparkSession, path) or [(0,)])[-1][0] + 1
        name = f"snap-{seq:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/new-{name}")
        ready.append((spark, path.rstrip("/"), name))
    for spark, path, name in ready:
        fs, source = _fs(spark, f"{path}/new-{name}")
        if not fs.rename(source, _fs(spark, f"{path}/{name}")[1]):
            raise OSError(f"cannot publish {path}/{name}")
