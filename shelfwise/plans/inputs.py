"""Shared lazy inputs of the jobs: the cleaned listings and the marts derived from them.

`MartInputs` builds each mart at most once per job, so a job that needs several marts
plans them over one shared cleaned-listings DataFrame; Spark then reuses the common
exchanges instead of recomputing the cleaning per consumer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import analytics, cleaning, marts
from shelfwise.session import ensure_utc, new_work_folder
from shelfwise.sources.tables import Tables


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result and return it read back from storage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class MartInputs:
    """The marts of one folder of tables, each built lazily and at most once."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)

    @cached_property
    def raw(self) -> DataFrame:
        return self.tables.raw_listings

    @cached_property
    def rules(self) -> DataFrame:
        return self.tables.title_rules

    @cached_property
    def series_rules(self) -> DataFrame:
        return self.tables.series_rules

    @cached_property
    def basket(self) -> DataFrame:
        return self.tables.basket

    @cached_property
    def complete(self) -> DataFrame:
        return cleaning.complete_listings(self.raw)

    @cached_property
    def fences(self) -> DataFrame:
        return cleaning.price_fences(cleaning.fence_input(self.raw))

    @cached_property
    def clean(self) -> DataFrame:
        """The cleaned listings. A job with one consumer reads just the columns it needs."""
        return cleaning.clean_listings(self.raw, self.rules)

    def share_clean(self) -> MartInputs:
        """For jobs that use the cleaned listings several times: writes them once to the
        shared checkpoint folder, so that the cleaning does not run for each use."""
        self.__dict__["clean"] = write_once(self.clean, new_work_folder(self.spark, "clean-listings"))
        return self

    @cached_property
    def fact(self) -> DataFrame:
        return marts.price_fact(self.clean)

    @cached_property
    def products(self) -> DataFrame:
        return marts.product_dimension(self.clean)

    @cached_property
    def stores(self) -> DataFrame:
        return marts.store_dimension(self.clean)

    @cached_property
    def changes(self) -> DataFrame:
        return marts.daily_price_changes(self.fact)

    @cached_property
    def category_summary(self) -> DataFrame:
        return marts.category_summary(self.fact)

    @cached_property
    def summary(self) -> DataFrame:
        return marts.product_summary(self.fact)

    @cached_property
    def typical(self) -> DataFrame:
        return marts.typical_series_price(self.fact)

    @cached_property
    def daily(self) -> DataFrame:
        return marts.daily_series_price(self.fact, self.typical)

    @cached_property
    def features(self) -> DataFrame:
        return marts.series_features(self.daily)

    @cached_property
    def price_stats(self) -> DataFrame:
        return analytics.product_price_stats(self.summary, self.fact)

    @cached_property
    def cheapest_today(self) -> DataFrame:
        return analytics.cheapest_per_category_today(self.clean)
