"""Estimation, forecasting and clustering models for meter readings.

Spark first aggregates the readings to a size bounded by the calendar, such as hourly or daily values per meter.
Any NumPy code processes one such bounded group at a time.
"""
