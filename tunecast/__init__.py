"""tunecast: weather-aware music recommendation as Spark DataFrame jobs.

The package turns landed forecast and music-chart responses into typed
tables, keeps a validated track catalog with upserts and quarantine, and
answers recommendation, search and chart queries for every district at once.

Layout:
  functions/  column expressions (rules, vocabularies, text formats, schemas)
  sources/    readers and writers (tables, payload parsing, CSV/Parquet batches)
  operators/  DataFrame -> DataFrame building blocks
  plans/      composed endpoint and ingest jobs, and table-level job entry points
  streaming/  incremental ingest over landed files with Structured Streaming
"""
