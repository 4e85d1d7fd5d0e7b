"""Multi-step jobs that a scheduler calls: ingest, model builds and the daily run."""
