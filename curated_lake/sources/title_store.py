"""A store of tables keyed by title that is changed a few titles at a time.

A change writes only the titles it touches, into folders of its own. A small commit file
then makes it count, for all tables at once. Until that file is there, readers and later
changes see the store as it was, so a change that was stopped can simply be made again;
what it had written is ignored. Readers take each title's rows from the newest part that
names it. After some changes the next one writes its tables whole, so that reading stays
cheap. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.sources.files import list_files, read_text, write_text

#: Changes that a table may hold beside its whole part before it is written whole again.
MOST_CHANGES = 8


@dataclass
class Commit:
    """The state after one change: each table's parts, oldest first, and the change's note."""

    version: int = -1
    tables: dict[str, list[str]] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)


class TitleStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def log(self) -> list[Commit]:
        """All commits, oldest first."""
        names = sorted(n for n in list_files(self.spark, f"{self.path}/commits") if n.endswith(".json"))
        return [Commit(**json.loads(read_text(self.spark, f"{self.path}/commits/{n}"))) for n in names]

    def head(self) -> Commit:
        names = [n for n in list_files(self.spark, f"{self.path}/commits") if n.endswith(".json")]
        return Commit(**json.loads(read_text(self.spark, f"{self.path}/commits/{max(names)}"))) if names else Commit()

    def read(self, table: str, commit: Commit | None = None) -> DataFrame:
        """The rows of a table as of a commit, the newest one by default."""
        parts = (commit or self.head()).tables[table]
        rows = [self.spark.read.parquet(f"{p}/rows").withColumn("_part", F.lit(n)) for n, p in enumerate(parts)]
        if len(parts) == 1:
            return rows[0].drop("_part")
        titles = [self.spark.read.parquet(f"{p}/titles").withColumn("_newest", F.lit(n)) for n, p in enumerate(parts) if n]
        newest = reduce(DataFrame.unionByName, titles).groupBy("tconst").agg(F.max("_newest").alias("_newest"))
        joined = reduce(DataFrame.unionByName, rows).join(newest, "tconst", "left")
        return joined.where(F.col("_part") == F.coalesce("_newest", F.lit(0))).drop("_part", "_newest")

    def create(self, tables: dict[str, DataFrame], note: dict[str, Any]) -> Commit:
        """Start a store with whole tables. An existing store is an error."""
        if self.head().version >= 0:
            raise FileExistsError(f"there is a store at {self.path}")
        return self._commit(Commit(), {name: [self._write(name, rows)] for name, rows in tables.items()}, note)

    def change(self, tables: dict[str, tuple[DataFrame, DataFrame]], note: dict[str, Any]) -> Commit:
        """Replace the rows of some titles: (titles, their new rows) for each table.

        `titles` has each `tconst` once; a title without new rows leaves the table.
        """
        head, parts = self.head(), {}
        for name, (titles, rows) in tables.items():
            if len(head.tables[name]) > MOST_CHANGES:
                kept = self.read(name, head).join(titles.select("tconst"), "tconst", "left_anti")
                parts[name] = [self._write(name, kept.unionByName(rows))]
            else:
                parts[name] = [*head.tables[name], self._write(name, rows, titles)]
        return self._commit(head, parts, note)

    def _write(self, table: str, rows: DataFrame, titles: DataFrame | None = None) -> str:
        folder = f"{self.path}/{table}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{folder}/rows")
        if titles is not None:
            titles.select("tconst").write.parquet(f"{folder}/titles")
        return folder

    def _commit(self, before: Commit, parts: dict[str, list[str]], note: dict[str, Any]) -> Commit:
        after = Commit(before.version + 1, before.tables | parts, note)
        write_text(self.spark, f"{self.path}/commits/{after.version:09d}.json", json.dumps(after.__dict__))
        return after
