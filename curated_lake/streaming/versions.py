"""Tables kept as numbered versions, one per streaming batch.

A batch writes version `v=<batch id>` derived from the newest version below it. A replayed
batch finds the same older version and the same input, and overwrites its own version
with the same rows, which makes foreachBatch writes exactly-once. Readers take the newest
version. Version folders are never deleted here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curated_lake.sources.files import list_subdirs, path_exists

INITIAL_VERSION = -1
#: Versions of changes after which all changes so far are merged, and the folder for that.
MERGE_EVERY, MERGED = 32, "merged"


def versions(spark: SparkSession, root: str) -> list[int]:
    """The complete versions; one whose write was stopped has no success marker."""
    found = []
    for name in list_subdirs(spark, root):
        if name.startswith("v="):
            try:
                found.append(int(name[2:]))
            except ValueError:
                continue
    return sorted(v for v in found if path_exists(spark, f"{version_path(root, v)}/_SUCCESS"))


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def newest_below(spark: SparkSession, root: str, version: int | None = None) -> str | None:
    """The newest version strictly below `version` (or overall), or None."""
    candidates = [v for v in versions(spark, root) if version is None or v < version]
    return version_path(root, candidates[-1]) if candidates else None


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


def write_changes(changes: DataFrame, root: str, version: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store a version that holds only what its batch changed.

    `merge` reduces the changes of several batches to what still counts. Every few versions
    all changes so far are merged into one table, so that readers need few folders.
    """
    write_version(changes, root, version)
    if (version + 1) % MERGE_EVERY == 0:
        write_version(merge(read_changes(changes.sparkSession, root, version)), f"{root}/{MERGED}", version)


def read_changes(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """The newest merged table, and every change after it up to version `until`."""
    merged = [v for v in versions(spark, f"{root}/{MERGED}") if until is None or v < until]
    since = merged[-1] if merged else INITIAL_VERSION - 1
    later = [v for v in versions(spark, root) if v > since and (until is None or v <= until)]
    found = [version_path(f"{root}/{MERGED}", v) for v in merged[-1:]] + [version_path(root, v) for v in later]
    if not found:
        raise FileNotFoundError(f"no table versions under {root}")
    return spark.read.parquet(*found)


def read_newest(spark: SparkSession, root: str) -> DataFrame:
    path = newest_below(spark, root)
    if path is None:
        raise FileNotFoundError(f"no table versions under {root}")
    return spark.read.parquet(path)
