"""Calibration and validation of the scoring rule."""
