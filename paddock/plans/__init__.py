"""The jobs: ingestion, reports, analyses, quality checks and batch loading."""
