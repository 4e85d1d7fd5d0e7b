"""Ingestion of API pages and landing files into the raw tables, with watermark tracking."""
