"""Pipelines: backfill, the incremental refresh and the serving export, as compositions of operators."""
