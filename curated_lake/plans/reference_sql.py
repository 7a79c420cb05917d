"""DuckDB SQL stating what some jobs return, kept beside the jobs as `<job>.sql` files.

Each statement reads the delivered tables as views named `title_basics`, `title_ratings`
and `rating_deliveries`. They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("curated_lake.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("curated_lake.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
