"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

# Rows of (id, flag)-sized records that may be broadcast; larger sides shuffle.
BROADCAST_ROWS = 1_000_000

# White space of the word rule: space, and tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so later steps
    neither repeat its work nor depend on the executors that did it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(small: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table marked for broadcast if it has at most ``rows`` rows.

    Beyond that it is returned unmarked and the join shuffles.
    """
    return F.broadcast(small) if small.count() <= rows else small


def ascii_lower(text: str | Column) -> Column:
    """Lower-cases A-Z and nothing else; NULL stays NULL."""
    return F.translate(F.col(text) if isinstance(text, str) else text, string.ascii_uppercase, string.ascii_lowercase)


def with_row_keys(documents: DataFrame) -> DataFrame:
    """``documents`` read from Parquet files with a ``row_key`` of their own.

    The key is the file's number and the row's place in the file, so every scan
    of the same files gives a row the same key.
    """
    place = documents.metadataColumn("_metadata")
    placed = documents.withColumns({"_file": place["file_path"], "_place": place["row_index"]})
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    numbers = documents.sparkSession.createDataFrame(list(zip(files, range(len(files)))), "_file string, _number bigint")
    key = F.shiftleft("_number", 40) + F.col("_place")
    return placed.join(F.broadcast(numbers), "_file").select(*documents.columns, key.alias("row_key"))


def one_of_each(keyed: DataFrame, groups: DataFrame, choice: Column) -> DataFrame:
    """The rows of ``keyed`` without all but one row of each group.

    ``groups`` has ``row_key`` and ``group``; rows it does not name stay.
    ``choice`` is an aggregate over ``doc_id`` and ``row_key`` that gives the key
    of the row to keep.
    """
    groups = stored(groups)
    chosen = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("group").agg(choice.alias("row_key"))
    copies = stored(groups.join(chosen, "row_key", "left_anti").select("row_key"))
    return without_ids(keyed, copies, "row_key").drop("row_key")


def without_ids(documents: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` whose ``key`` is not among the stored ``ids``."""
    return documents.join(sized(ids.select(key)), key, "left_anti").select(*documents.columns)
