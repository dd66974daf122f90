"""JSON envelopes of the visits service: parsing landed ones, rendering new ones.

A success envelope looks like::

    {"responseCode":200,"responseMessage":"...",
     "sensor_visits":{"door_name":"...","open_date":"...",
                      "datas":[{"hour":8,"visits_nb":12}, ...]}}

and an error envelope like ``{"responseCode":400,"errorMessage":"..."}``.

Each landed text is parsed once, into a variant, whose values keep their JSON
types.  A landed row is *accepted* when its text is one complete JSON object
(names not repeated within an object) with ``responseCode`` 200, a door name and
a valid date text, both strings, and a ``datas`` array; every other row is a
reject.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorcount import config
from doorcount.config import DEFAULT_END, DEFAULT_START
from doorcount.functions.calendar import is_open_hour, open_day_calendar, open_hours
from doorcount.functions.dates import parse_open_date

SLOT = ["door_name", "open_date", "hour"]
WRITE_OPTIONS = {"ignoreNullFields": "false"}


def _typed(document: Column, path: str, json_type: str, spark_type: str) -> Column:
    """The value at ``path`` if it has this JSON type, not one that could be cast to it; else NULL."""
    found = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(found.startswith(json_type), F.try_variant_get(document, path, spark_type))


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once a row, however many expressions use it.

    The optimizer copies a plain column's expression to every place that
    refers to it, but not across a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def accepted_days(raw: DataFrame, col: str = "value") -> DataFrame:
    """Door and date of every accepted envelope, those without readings included."""
    return parse_envelopes(raw, col).where("accepted").select("door_name", F.col("parsed_date").alias("open_date"))


def parse_envelopes(raw: DataFrame, col: str = "value") -> DataFrame:
    """Add the fields of the envelope, ``parsed_date`` and ``accepted`` to landed rows.

    ``response_code`` and ``error_message`` are NULL where the text is no
    complete JSON object, or the field has another type.
    """
    # Between brackets and before an end mark, a text is the first of exactly two
    # elements; trailing text, a second object or a missing brace changes that.
    document = F.try_parse_json(F.concat(F.lit("["), F.col(col), F.lit(',"end"]')))
    whole = (_typed(F.col("document"), "$[1]", "STRING", "string") == "end") & F.schema_of_variant(
        F.try_variant_get("document", "$[0]", "variant")).startswith("OBJECT")
    field = lambda path, json_type, spark_type: _typed(F.col("document"), f"$[0].{path}", json_type, spark_type)
    fields = F.when(whole, F.struct(
        field("responseCode", "BIGINT", "int").alias("response_code"),
        field("errorMessage", "STRING", "string").alias("error_message"),
        field("sensor_visits.door_name", "STRING", "string").alias("door_name"),
        field("sensor_visits.open_date", "STRING", "string").alias("open_date_text"),
        field("sensor_visits.datas", "ARRAY", "array<variant>").alias("datas")))
    parsed = _once(_once(raw, "document", document), "fields", fields).select(*raw.columns, "fields.*")
    parsed = _once(parsed, "parsed_date", parse_open_date("open_date_text"))
    accepted = ((F.col("response_code") == 200) & F.col("door_name").isNotNull() & F.col("parsed_date").isNotNull()
                & F.col("datas").isNotNull())
    return parsed.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def read_visit_payloads(raw: DataFrame, col: str = "value") -> DataFrame:
    """One row per hourly element of every accepted envelope, fetches kept apart.

    ``pos`` is the element's position in its envelope, used to let the later
    element win when an envelope lists an hour twice.
    """
    return readings_of(parse_envelopes(raw, col).where("accepted")).where(F.col("hour").isNotNull())


def readings_of(accepted: DataFrame, outer: bool = False) -> DataFrame:
    """The elements of accepted envelopes; with ``outer`` also one row for each envelope without any."""
    number = F.schema_of_variant(F.try_variant_get("elem", "$.visits_nb", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    each = F.posexplode_outer if outer else F.posexplode
    return accepted.select(
        "fetch_id", "fetched_at", "door_name", F.col("parsed_date").alias("open_date"), "open_date_text",
        each("datas").alias("pos", "elem"),
    ).withColumns({
        "hour": _typed(F.col("elem"), "$.hour", "BIGINT", "int"),
        "visits_nb": F.when(number, F.try_variant_get("elem", "$.visits_nb", "double")),
    }).select("fetch_id", "fetched_at", "door_name", "open_date", "open_date_text", "hour", "visits_nb", "pos")


def quarantine_visit_payloads(raw: DataFrame, col: str = "value") -> DataFrame:
    """Every landed row that is not an acceptable success envelope, with its error fields."""
    rejected = parse_envelopes(raw, col).where(~F.col("accepted"))
    return rejected.select("fetch_id", "fetched_at", F.col(col).alias("raw"), "response_code", "error_message")


def latest_fetch_per_slot(flat: DataFrame) -> DataFrame:
    """Per slot, the element of the latest fetch (fetched_at, then fetch_id, then position).

    ``max(struct(...))`` is a partial aggregate, so repeated landings collapse
    map-side; a NULL from the latest fetch replaces an earlier number.
    """
    best = flat.groupBy(*SLOT).agg(
        F.max(F.struct("fetched_at", "fetch_id", "pos", "visits_nb")).alias("w"))
    return best.select(*SLOT, "w.visits_nb", "w.fetch_id", "w.fetched_at")


def payload_refetch_changes(flat: DataFrame) -> DataFrame:
    """Slots whose value changed between the first and the latest accepted fetch."""
    per_fetch = flat.groupBy(*SLOT, "fetch_id", "fetched_at").agg(
        F.max(F.struct("pos", "visits_nb")).getField("visits_nb").alias("visits_nb"))
    version = F.struct("fetched_at", "fetch_id", "visits_nb")
    per_slot = per_fetch.groupBy(*SLOT).agg(
        F.min(version).alias("first"), F.max(version).alias("latest"),
        F.count("*").alias("n_fetches"))
    return per_slot.where(
        ~F.col("first.visits_nb").eqNullSafe(F.col("latest.visits_nb"))
    ).select(
        *SLOT,
        F.col("first.visits_nb").alias("first_value"),
        F.col("latest.visits_nb").alias("latest_value"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("latest.fetched_at").alias("latest_fetched_at"),
        "n_fetches",
    )


def plan_payload_refetches(raw: DataFrame, sensors: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END,
                           col: str = "value") -> DataFrame:
    """Door-days to fetch again, because an opening hour has no value in the latest accepted fetches.

    Covers every open day of each catalog door that an accepted envelope names.
    The envelopes are read once: their readings are reduced to the latest of
    each hour, then to one row for each door and day.
    """
    version = F.struct("fetched_at", "fetch_id", "pos", "visits_nb")
    hours = readings_of(parse_envelopes(raw, col).where("accepted"), outer=True).groupBy(*SLOT).agg(
        F.max(version).getField("visits_nb").alias("visits_nb"), F.max("fetched_at").alias("fetched_at"),
        F.collect_set("fetch_id").alias("fetches"))
    # A door and day have few fetches.
    days = hours.groupBy("door_name", "open_date").agg(
        F.count_if(is_open_hour("hour")).alias("n_slots"), F.count_if(is_open_hour("hour") & F.col("visits_nb").isNull()).alias("n_null"),
        F.size(F.array_distinct(F.flatten(F.collect_list("fetches")))).alias("n_fetches"), F.max("fetched_at").alias("last_fetched_at"))
    doors = sensors.select("door_name").join(days.select("door_name").distinct(), "door_name", "left_semi")
    number = lambda column, kind: F.coalesce(column, F.lit(0)).cast(kind)
    return doors.withColumn("open_date", F.explode(open_day_calendar(start, end))).join(days, ["door_name", "open_date"], "left").select(
        "door_name", "open_date", (F.size(open_hours()) - number("n_slots", "int")).alias("n_absent"), number("n_null", "int").alias("n_null"),
        number("n_fetches", "long").alias("n_fetches"), "last_fetched_at").where("n_absent + n_null > 0")


def success_envelope(door: Column, date_text: Column, message: Column, datas: Column) -> Column:
    """JSON text of a success envelope; NULL readings are written as ``null``."""
    return F.to_json(F.struct(
        F.lit(200).alias("responseCode"),
        message.alias("responseMessage"),
        F.struct(door.alias("door_name"), date_text.alias("open_date"),
                 datas.alias("datas")).alias("sensor_visits"),
    ), WRITE_OPTIONS)


def error_envelope(code: Column, message: Column) -> Column:
    """JSON text of an error envelope."""
    return F.to_json(F.struct(code.alias("responseCode"), message.alias("errorMessage")),
                     WRITE_OPTIONS)


def payload_column() -> Column:
    """Envelope text of a served request: success for ``ok``, else an error envelope."""
    return F.when(
        F.col("status") == "ok",
        success_envelope(F.col("door_name"), F.col("open_date"), F.col("message"),
                         F.col("datas")),
    ).otherwise(error_envelope(F.col("response_code"), F.col("message")))


def to_visit_payloads(served: DataFrame) -> DataFrame:
    """Render each served request as the service's envelope text.

    ``served`` carries the request's texts (``door_name``, ``open_date``) and
    the outcome columns of the bulk service.
    """
    return served.select("request_id", "response_code", payload_column().alias("payload"))


def publish_day_envelopes(footfall: DataFrame) -> DataFrame:
    """One success envelope per door and open day from in-house hourly counts."""
    days = footfall.groupBy("door_name", "open_date").agg(
        F.sort_array(F.collect_list(F.struct("hour", "visits_nb"))).alias("datas"))
    date_text = F.date_format("open_date", "yyyy-MM-dd")
    message = F.format_string(config.MSG_OK, date_text, F.col("door_name"))
    return days.select(
        "door_name", "open_date",
        success_envelope(F.col("door_name"), date_text, message, F.col("datas")).alias("payload"),
    )
