"""Declared schemas of the input tables.

Tables are always read with these schemas, never inferred, so a file with a
drifted type fails fast instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENSORS = T.StructType([
    T.StructField("door_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("avg_door_passes", T.DoubleType()),
    T.StructField("std_door_passes", T.DoubleType()),
    T.StructField("pct_dysfunction", T.DoubleType()),
    T.StructField("pct_breakdown", T.DoubleType()),
])

DAYPARTS = T.StructType([
    T.StructField("start_hour", T.IntegerType()),
    T.StructField("end_hour", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

PASSAGES = T.StructType([
    T.StructField("passage_id", T.LongType()),
    T.StructField("door_name", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

READINGS = T.StructType([
    T.StructField("door_name", T.StringType()),
    T.StructField("open_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("visits_nb", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FAULTS = T.StructType([
    T.StructField("door_name", T.StringType()),
    T.StructField("open_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("fault", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("door_name", T.StringType()),
    T.StructField("open_date", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

VISIT_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

STORE_RECEIPTS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("n_receipts", T.LongType()),
])

TABLES = {
    "sensors": SENSORS,
    "dayparts": DAYPARTS,
    "passages": PASSAGES,
    "readings": READINGS,
    "faults": FAULTS,
    "requests": REQUESTS,
    "visit_payloads": VISIT_PAYLOADS,
    "store_receipts": STORE_RECEIPTS,
}

# One hourly reading inside an envelope's ``datas`` array.
DATAS_ELEMENT = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("visits_nb", T.DoubleType()),
])
DATAS = T.ArrayType(DATAS_ELEMENT)
