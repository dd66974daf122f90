"""The visits service in bulk: validating and answering door-and-date requests.

The service answers a door name and a date text.  The first matching rule
gives the outcome:

====================  ====  ==================================================
status                code  message
====================  ====  ==================================================
missing_parameter     422   Missing door_name or open_date
unknown_door          400   The door {door_name} does not exist in the database
bad_date              400   Error on input date {open_date}, date format is ...
closed_day            400   Error, weekday selected is a Sunday, no data ...
no_data               404   No readings for the day {open_date} and the ...
ok                    200   Successfully fetched visits for the day ...
====================  ====  ==================================================

An unknown door outranks a bad date.  Texts are echoed exactly as written.
No expression here can raise on bad input, so one odd request never fails a
job over millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorcount import config
from doorcount.functions.calendar import is_closed_day
from doorcount.functions.dates import parse_open_date
from doorcount.operators.readings import nest_day_visits, open_slot_rows


def parse_open_dates(requests: DataFrame) -> DataFrame:
    """``request_id, open_date, parsed_date`` for every request."""
    return requests.select("request_id", "open_date",
                           parse_open_date("open_date").alias("parsed_date"))


def validate_requests(requests: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``parsed_date, status, response_code, message`` to every request.

    The catalog lookup is a left join on the exact door name; the outcome is
    an ordered ``CASE`` chain, so every request gets exactly one status.
    """
    known = (
        sensors.where(F.col("door_name").isNotNull())
        .select("door_name").distinct().withColumn("_known", F.lit(True))
    )
    rows = requests.join(known, "door_name", "left").withColumn(
        "parsed_date", parse_open_date("open_date"))
    door, text = F.col("door_name"), F.col("open_date")
    missing = door.isNull() | text.isNull()
    unknown = F.col("_known").isNull()
    bad = F.col("parsed_date").isNull()
    closed = is_closed_day("parsed_date")
    status = (
        F.when(missing, F.lit("missing_parameter"))
        .when(unknown, F.lit("unknown_door"))
        .when(bad, F.lit("bad_date"))
        .when(closed, F.lit("closed_day"))
        .otherwise(F.lit("ok"))
    )
    code = (
        F.when(missing, F.lit(422))
        .when(unknown | bad | closed, F.lit(400))
        .otherwise(F.lit(200))
    )
    message = (
        F.when(missing, F.lit(config.MSG_MISSING))
        .when(unknown, F.format_string(config.MSG_UNKNOWN_DOOR, door))
        .when(bad, F.format_string(config.MSG_BAD_DATE, text))
        .when(closed, F.lit(config.MSG_CLOSED_DAY))
        .otherwise(F.format_string(config.MSG_OK, text, door))
    )
    return rows.withColumns({
        "status": status,
        "response_code": code.cast("int"),
        "message": message,
    }).drop("_known")


def serve_visit_requests(requests: DataFrame, sensors: DataFrame,
                         curated: DataFrame) -> DataFrame:
    """Answer requests in bulk: outcome plus that day's hour-ordered readings."""
    return answer_from_days(requests, sensors, nest_day_visits(curated))


def answer_from_days(requests: DataFrame, sensors: DataFrame, nested: DataFrame) -> DataFrame:
    """Answer requests from readings already nested per door and day.

    There is one row per door-day, so a request costs one equi-join probe
    however it wrote its date.  An ``ok`` request without readings becomes
    ``no_data`` (404).
    """
    days = nested.select(
        "door_name", F.col("open_date").alias("parsed_date"),
        F.col("datas").alias("_datas"), F.lit(True).alias("_has_data"))
    rows = validate_requests(requests, sensors).join(
        days, ["door_name", "parsed_date"], "left")
    no_data = (F.col("status") == "ok") & F.col("_has_data").isNull()
    served = rows.withColumns({
        "status": F.when(no_data, F.lit("no_data")).otherwise(F.col("status")),
        "response_code": F.when(no_data, F.lit(404)).otherwise(F.col("response_code")).cast("int"),
        "message": F.when(no_data, F.format_string(config.MSG_NO_DATA, "open_date", "door_name"))
        .otherwise(F.col("message")),
    })
    datas = F.when(F.col("status") == "ok", F.col("_datas"))
    return served.withColumn("datas", datas).withColumn(
        "n_readings", F.size("datas").cast("int")
    ).withColumn(
        "n_readings", F.when(F.col("datas").isNotNull(), F.col("n_readings"))
    ).drop("_datas", "_has_data")


def request_status_daily(served: DataFrame) -> DataFrame:
    """Requests per received day and status, distinct doors and share of the day."""
    per_status = served.groupBy(
        F.to_date("requested_at").alias("request_day"), "status"
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("door_name").alias("n_doors"),
    )
    day = Window.partitionBy("request_day")
    return per_status.withColumn(
        "share", F.col("n_requests") / F.sum("n_requests").over(day))


def door_request_demand(served: DataFrame, sensors: DataFrame) -> DataFrame:
    """Catalog doors ranked by how often the service is asked about them."""
    doors = sensors.where(F.col("door_name").isNotNull()).select("door_name", "store_id")
    # Count first: requests for the busiest door never meet in one task.
    per_door = served.groupBy("door_name").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_distinct("parsed_date").alias("n_dates"),
    ).join(doors, "door_name")
    # Competition rank without a single global sort: rank(v) = 1 + number of
    # doors with more requests.  The distinct request counts v_1 < ... < v_k
    # satisfy k(k+1)/2 <= total requests, so the table ranked in one window
    # holds at most sqrt(2 x requests) rows, however many doors there are.
    levels = per_door.groupBy("n_requests").agg(F.count("*").alias("_doors"))
    above = Window.orderBy(F.desc("n_requests")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        "n_requests",
        (F.coalesce(F.sum("_doors").over(above), F.lit(0)) + 1).cast("int").alias("demand_rank"),
    )
    return per_door.join(ranks, "n_requests").select(
        "door_name", "store_id", "n_requests", "n_ok", "n_dates", "demand_rank")


def restated_request_answers(requests: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Requests whose answer differs today, because readings were loaded or restated after it was given.

    The answer then holds, for each hour, the latest load up to
    ``requested_at``; the answer now holds the latest of all.  A NULL reading
    is a value of its own.
    """
    asked = validate_requests(requests, sensors).where("status = 'ok'").select(
        "request_id", "door_name", F.col("parsed_date").alias("open_date"), "requested_at")
    # A door and day has at most twelve hours with a few loads each.
    days = open_slot_rows(readings).groupBy("door_name", "open_date", "hour").agg(
        F.collect_set(F.struct("loaded_at", "visits_nb")).alias("loads")).groupBy("door_name", "open_date").agg(
        F.collect_list("loads").alias("hours"), F.max(F.array_max("loads")["loaded_at"]).alias("last_load"))
    known = lambda loads: F.array_max(F.filter(loads, lambda x: x["loaded_at"] <= F.col("requested_at")))
    answers = asked.join(days, ["door_name", "open_date"]).where("last_load > requested_at").withColumn(
        "hours", F.transform("hours", lambda loads: F.struct(known(loads).alias("then"), F.array_max(loads).alias("now"))))

    def visits(answer: str) -> Column:
        values = F.filter(F.transform("hours", lambda h: h[answer]["visits_nb"]), lambda v: v.isNotNull())
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, b: a + b))

    changed = lambda h: h["then"].isNotNull() & ~h["then"]["visits_nb"].eqNullSafe(h["now"]["visits_nb"])
    return answers.select(
        "request_id", "door_name", "open_date", F.size(F.filter("hours", lambda h: h["then"].isNull())).alias("n_added"),
        F.size(F.filter("hours", changed)).alias("n_changed"), visits("then").alias("visits_then"),
        visits("now").alias("visits_now")).where("n_added + n_changed > 0")
