"""Loading the delivered sources in the shape the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curated_lake.operators.cleaning import lowercase_columns, require_columns
from curated_lake.sources.tables import RATING_DELIVERIES, TITLE_BASICS, TITLE_RATINGS, load_source

# Columns each delivered source must carry, in their delivered spelling.
BASICS_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
]
RATINGS_COLUMNS = ["tconst", "averageRating", "numVotes"]
DELIVERIES_COLUMNS = ["tconst", "averageRating", "numVotes", "deliveryDate", "landedAt"]

EXPECTED_COLUMNS = {
    TITLE_BASICS: BASICS_COLUMNS,
    TITLE_RATINGS: RATINGS_COLUMNS,
    RATING_DELIVERIES: DELIVERIES_COLUMNS,
}


def delivered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A delivered source, checked for its required columns, delivered names kept."""
    df = load_source(spark, source_dir, name)
    require_columns(df, EXPECTED_COLUMNS[name], name)
    return df


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A delivered source with lower-cased column names, as the raw zone holds it."""
    return lowercase_columns(delivered(spark, source_dir, name))
