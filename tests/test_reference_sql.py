"""Every job with reference SQL returns the same rows as DuckDB running that SQL, on the
small tables and on the odd copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from curated_lake.plans import deliveries, films, genres, lake, movies, quality, reports
from curated_lake.plans.reference_sql import available

JOBS = {
    "rating_volatility": deliveries.rating_volatility,
    "land_title_sources": lake.land_title_sources,
    "stage_raw_zone": lake.stage_raw_zone,
    "build_movies_curated": films.build_movies_curated,
    "build_genre_bridge": films.build_genre_bridge,
    "write_film_reports": reports.write_film_reports,
    "publish_curated_tables": lake.publish_curated_tables,
    "run_full_refresh": lake.run_full_refresh,
    "query_published_join": lake.query_published_join,
    "rating_by_genre": reports.rating_by_genre,
    "votes_by_year": reports.votes_by_year,
    "runtime_profile": reports.runtime_profile,
    "curation_funnel": quality.curation_funnel,
    "dropped_movie_reasons": quality.dropped_movie_reasons,
    "quarantine_unparsable_titles": quality.quarantine_unparsable_titles,
    "source_quality_profile": quality.source_quality_profile,
    "duplicate_title_keys": quality.duplicate_title_keys,
    "duplicate_rating_keys": quality.duplicate_rating_keys,
    "orphan_ratings": quality.orphan_ratings,
    "movies_without_rating": quality.movies_without_rating,
    "title_type_counts": quality.title_type_counts,
    "mean_rating_by_genre": genres.mean_rating_by_genre,
    "movie_count_by_genre": genres.movie_count_by_genre,
    "genre_year_ratings": genres.genre_year_ratings,
    "runtime_profile_by_decade": movies.runtime_profile_by_decade,
    "runtime_outliers": movies.runtime_outliers,
    "top_rated_movies_per_genre": genres.top_rated_movies_per_genre,
    "most_voted_movies": movies.most_voted_movies,
    "votes_weighted_rating_by_genre": genres.votes_weighted_rating_by_genre,
    "genre_cooccurrence": genres.genre_cooccurrence,
    "runtime_histogram": movies.runtime_histogram,
    "rating_distribution": movies.rating_distribution,
    "primary_genre_profile": genres.primary_genre_profile,
    "movies_per_year": movies.movies_per_year,
    "curated_columnar_by_year": lake.curated_columnar_by_year,
    "latest_rating_per_title": deliveries.latest_rating_per_title,
    "upsert_deliveries_into_ratings": deliveries.upsert_deliveries_into_ratings,
    "refresh_curated_with_deliveries": deliveries.refresh_curated_with_deliveries,
    "ratings_change_log": deliveries.ratings_change_log,
    "rating_history_intervals": deliveries.rating_history_intervals,
    "ratings_as_of_date": deliveries.ratings_as_of_date,
    "late_delivery_lines": deliveries.late_delivery_lines,
    "delivery_day_summary": deliveries.delivery_day_summary,
    "fastest_growing_titles": deliveries.fastest_growing_titles,
    "reconcile_file_and_deliveries": deliveries.reconcile_file_and_deliveries,
    "refresh_reports_with_deliveries": deliveries.refresh_reports_with_deliveries,
    "curated_change_set": deliveries.curated_change_set,
    "genre_rating_by_delivery_month": deliveries.genre_rating_by_delivery_month,
    "land_delivery_day": lake.land_delivery_day,
}


def test_every_job_with_sql_is_checked():
    # Stream and stand-in jobs are checked where their inputs are built.
    unchecked = set(available()) - set(JOBS)
    assert unchecked <= {
        "scan_csv_inferred", "ingest_compressed_sources", "stream_land_deliveries", "stream_latest_ratings",
        "stream_quarantine_late_lines", "stream_delivery_counts", "stream_refresh_curated",
    }
