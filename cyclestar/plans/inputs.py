"""Loading the canonical row sets of a data folder for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestar.config import use_utc
from cyclestar.plans import bikeshare
from cyclestar.sources.tables import read_source


class Inputs:
    """The source tables of one data folder and the row sets derived from them.

    Each accessor builds a lazy plan; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    def silver(self, name: str) -> DataFrame:
        return bikeshare.silver_table(self.raw(name), name)

    def current_trips(self) -> DataFrame:
        return bikeshare.current_trips(self.raw("trips"))

    def rider_rows(self) -> DataFrame:
        return bikeshare.rider_rows(self.raw("riders"))
