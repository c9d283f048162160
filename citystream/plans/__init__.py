"""Runnable jobs: each reads the landed tables under a data folder and returns a result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
Parquet tables (``air_quality_msgs.parquet``, ``zone_profile.parquet``, ...).
"""
