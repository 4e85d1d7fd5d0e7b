"""Models for price recalibration, outcome forecasting and category classification."""
