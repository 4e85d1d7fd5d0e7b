"""Calibration analytics for prediction markets on Spark.

Measures how well market-implied probabilities match observed outcome rates. The library ingests an
exchange's event and market documents, parses them into typed, versioned records, scores every
settled market and reports on the scores.
"""

__version__ = "0.1.0"
