"""Data quality: declarative column tests and audits of the raw and staged data."""
