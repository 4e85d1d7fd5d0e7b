"""Staging and mart models built from the raw tables, with their maintenance and history."""
