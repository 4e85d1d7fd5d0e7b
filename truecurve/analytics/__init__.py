"""Reports on the accuracy and calibration of market prices."""
