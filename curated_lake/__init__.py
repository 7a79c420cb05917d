"""Curated lake: a Spark batch and streaming pipeline for a film catalogue.

Delimited title and rating files move through landing, raw and curated zones; the curated
movie table and its genre bridge are published as SQL tables; reports, quality checks and
rating-delivery history are computed from them as Spark jobs.

Subpackages:
  functions  column expressions: the parsing rules shared by every job
  operators  reusable DataFrame operators (profiles, latest-per-key, top-k, explode)
  sources    readers and writers for the zones, and file-system checks
  plans      the film jobs, each a function of (spark, source_dir)
  streaming  Structured Streaming jobs over rating deliveries
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
