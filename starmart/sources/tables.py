"""Readers for the raw input tables kept as Parquet in one folder.

The folder holds ``listen_log`` and ``song_catalog`` (records as a JSON reader yields them),
``log_json`` and ``song_json`` (raw file text, one row per log line or song file) and
``log_jsonpaths`` (the column-to-JSONPath map for log lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class RawTables:
    """The raw tables of one data folder, read lazily so scans prune columns and push
    filters down to Parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def listen_log(self) -> DataFrame:
        return self.table("listen_log")

    @property
    def song_catalog(self) -> DataFrame:
        return self.table("song_catalog")

    @property
    def log_json(self) -> DataFrame:
        return self.table("log_json")

    @property
    def song_json(self) -> DataFrame:
        return self.table("song_json")

    @property
    def log_jsonpaths(self) -> DataFrame:
        return self.table("log_jsonpaths")
