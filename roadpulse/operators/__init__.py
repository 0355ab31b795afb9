"""DataFrame-to-DataFrame operators: ingest, reports, quality checks and metrics."""
