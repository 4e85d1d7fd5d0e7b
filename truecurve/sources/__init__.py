"""Readers and writers for input tables, landing files, warehouse tables and CSV exports."""
