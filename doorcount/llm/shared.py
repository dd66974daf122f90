"""Readers, scratch folders and joins on sets of document ids."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorcount.session import checkpoint_dir
from doorcount.sources.tables import table_path

#: Words every text operator knows as blanks: tab to carriage return, and space.
BLANKS = r"[\x20\x09-\x0D]+"
#: Bits of the filter in front of joins on ids, and how many numbers of 64 bits share a row of it: 8192 rows are broadcast at most.
FILTER_BITS = 1 << 26
ROW_SLOTS = 128


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables, with the columns its files have."""
    return spark.read.parquet(table_path(folder, name))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path in the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def single_spaced(text: Column) -> Column:
    """``text`` with every run of blanks as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def crc_fold(key: Column, folds: int = 5) -> Column:
    """A stable fold number of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame, key: str) -> DataFrame:
    """The bits that ``ids`` set in a filter of fixed size: ``__row`` and ``__bits``, 64 of them for each slot of the row.

    Many slots share a row, because a broadcast row takes several times the
    memory of its one number, on every executor and where the table is put together.
    """
    slots = (ids.select(_place(key).alias("p")).groupBy(F.shiftright("p", 6).alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 AS int)))").alias("bits")))
    entry = F.struct((F.col("slot") % ROW_SLOTS).cast("tinyint"), "bits")
    return (slots.groupBy(F.floor(F.col("slot") / ROW_SLOTS).alias("__row"))
            .agg(F.map_from_entries(F.collect_list(entry)).alias("__bits")))


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``__hit``: false where the key is surely not among ``ids``.

    Only rows whose bit is set in the filter need the exact join that follows,
    so the other rows are never shuffled.
    """
    slot = F.shiftright("__place", 6)
    found = F.coalesce(F.try_element_at("__bits", (slot % ROW_SLOTS).cast("tinyint")), F.lit(0).cast("long"))
    hit = F.call_function("shiftrightunsigned", found, F.col("__place").bitwiseAND(63).cast("int")).bitwiseAND(1) == 1
    return (rows.withColumn("__place", _place(key)).withColumn("__row", F.floor(slot / ROW_SLOTS))
            .join(F.broadcast(id_filter(ids, key)), "__row", "left")
            .withColumn("__hit", hit).drop("__place", "__row", "__bits"))


def with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among ``ids``; only about these rows are shuffled."""
    return (_marked(rows, ids, key).filter("__hit").drop("__hit")
            .join(ids.select(key), key, "left_semi").select(*rows.columns))


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among ``ids``, those without a key included."""
    marked = _marked(rows, ids, key)
    unsure = marked.filter("__hit").drop("__hit").join(ids.select(key), key, "left_anti")
    return marked.filter("NOT __hit").drop("__hit").select(*rows.columns).unionByName(unsure.select(*rows.columns))
