"""Tables whose rows are kept, read and replaced by date.

The rows of a date lie in `<table>/rows/<column>=<date>/batch=<batch>/`, and a small versioned
list names the batch that is current for each date. A change first adds files and then commits
a new list. So readers see all changed dates at once or none of them, files that someone reads
are never overwritten, and a run that stops half-way leaves the table as it was.

Only the files of the dates asked for are listed and read. One run at a time may write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources.lake import NO_DATE, find_folders, read_current, replace_table

Dates = Iterable[dt.date | None]

ROWS_PER_PART = 250_000  # rows of one date that one task gathers


def in_dates(column: str, dates: Dates) -> Column:
    """Whether a column holds one of the dates, given as literals so that partitions are pruned.
    None stands for rows without a date."""
    dates = set(dates)
    known = F.coalesce(F.col(column).isin(sorted(dates - {None})), F.lit(False))
    return (known | F.col(column).isNull()) if None in dates else known


def gather_dates(rows: DataFrame, key: list[str], largest: int, alike: str,
                 date_column: str = "ingest_date") -> DataFrame:
    """One row per date and `key`, with the rows of a date gathered in few tasks.

    One shuffle does both, so rows move once on their way into a table kept by date. `largest` is
    about how many rows the fullest date has; each ROWS_PER_PART of them can go to another task.
    Rows equal in `alike` resemble each other; they travel side by side, which compresses better.
    """
    parts = largest // ROWS_PER_PART + 1
    return (rows.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)))
            .sortWithinPartitions(date_column, alike).repartition(date_column, "_part")
            .dropDuplicates([date_column, "_part", *key]).drop("_part"))


class DatedTable:
    """A table of `schema` under `path`, kept by its date column."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 date_column: str = "ingest_date"):
        self.spark, self.path, self.schema, self.date_column = spark, path, schema, date_column
        self.rows = f"{path}/rows"

    def batches(self) -> dict[dt.date | None, str]:
        """The dates of the table and the batch that holds the rows of each."""
        listed = read_current(self.spark, f"{self.path}/dates")
        return {} if listed is None else {r["date"]: r["batch"] for r in listed.collect()}

    def read(self, dates: Dates | None = None) -> DataFrame:
        """All rows, or those of the given dates."""
        batches = self.batches()
        wanted = batches if dates is None else {d: batches[d] for d in set(dates) if d in batches}
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.rows}/{self.date_column}={date or NO_DATE}/batch={batch}"
                   for date, batch in wanted.items()]
        return (self.spark.read.schema(self.schema).option("basePath", self.rows)
                .parquet(*folders).select(*self.schema.names))

    def replace(self, rows: DataFrame, dates: Dates = (),
                gathered: bool = False) -> list[dt.date | None]:
        """Makes `rows` the whole content of every date that they have; other dates among
        `dates` are emptied. Returns the dates that have rows. Rows that `gather_dates` returned
        are `gathered` and not shuffled again."""
        batch = f"b{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.names, F.lit(batch).alias("batch"))
        ((rows if gathered else rows.hint("rebalance", self.date_column))
         .write.mode("append").partitionBy(self.date_column, "batch").parquet(self.rows))
        names = [folder.rsplit("/", 2)[1].split("=", 1)[1] for folder in find_folders(
            self.spark, f"{self.rows}/{self.date_column}=*/batch={batch}")]
        written = [None if name == NO_DATE else dt.date.fromisoformat(name) for name in names]
        gone = set(dates)
        current = {d: b for d, b in self.batches().items() if d not in gone}
        current |= dict.fromkeys(written, batch)
        replace_table(self.spark.createDataFrame(list(current.items()), "date date, batch string"),
                      f"{self.path}/dates")
        return written
