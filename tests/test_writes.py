"""Written tables: reruns replace only their dates, upserts are order-free."""

from __future__ import annotations

import tempfile
from datetime import date

from pyspark.sql import functions as F

from doorcount.plans import footfall as ff_jobs
from doorcount.plans import provider as pv_jobs
from doorcount.plans.provider import curated_readings
from doorcount.sources.tables import read_table


def test_footfall_rerun_replaces_only_its_dates(spark, small):
    target = tempfile.mkdtemp(prefix="footfall-")
    full = ff_jobs.write_hourly_footfall(spark, small, target)
    ff_jobs.write_hourly_footfall(spark, small, target, date(2026, 2, 2), date(2026, 2, 8))
    table = spark.read.parquet(target).select(*full.columns)
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0


def test_loading_in_batches_equals_one_load(spark, small):
    readings = read_table(spark, small, "readings")
    target = tempfile.mkdtemp(prefix="curated-")
    aside = tempfile.mkdtemp(prefix="aside-")
    stamps = sorted(r.loaded_at for r in readings.select("loaded_at").distinct().collect())
    middle = stamps[len(stamps) // 2]
    pv_jobs.run_load_provider_readings(spark, readings.where(F.col("loaded_at") <= middle), target, aside)
    pv_jobs.run_load_provider_readings(spark, readings.where(F.col("loaded_at") > middle), target, aside)
    # Loading the second batch again changes nothing.
    table = pv_jobs.run_load_provider_readings(
        spark, readings.where(F.col("loaded_at") > middle), target, aside)
    want = curated_readings(spark, small)
    got = table.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_in_batches_equals_one_batch(spark, small):
    from doorcount.plans.service import ingest_visit_payloads, run_ingest_visit_payloads

    landed = read_table(spark, small, "visit_payloads")
    store = tempfile.mkdtemp(prefix="store-")
    quarantine = tempfile.mkdtemp(prefix="quarantine-")
    stamps = sorted(r.fetched_at for r in landed.select("fetched_at").distinct().collect())
    middle = stamps[len(stamps) // 2]
    run_ingest_visit_payloads(spark, landed.where(F.col("fetched_at") <= middle), store, quarantine)
    table = run_ingest_visit_payloads(spark, landed.where(F.col("fetched_at") > middle), store,
                                      quarantine)
    want = ingest_visit_payloads(spark, small)
    got = table.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_curated_table_rebuild_is_stable(spark, small):
    target = tempfile.mkdtemp(prefix="trusted-")
    first = pv_jobs.write_curated_door_readings(spark, small, target).collect()
    second = pv_jobs.write_curated_door_readings(spark, small, target).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def test_text_writers_land_one_line_per_row(spark, small):
    from doorcount.plans import service as sv_jobs

    served_dir = tempfile.mkdtemp(prefix="served-")
    served = sv_jobs.run_serve_visit_requests(spark, small, served_dir)
    assert spark.read.text(served_dir).count() == served.count() == read_table(spark, small, "requests").count()

    fetch_dir = tempfile.mkdtemp(prefix="fetch-")
    day = date(2026, 3, 14)
    sv_jobs.run_daily_fetch_all_doors(spark, small, fetch_dir, day)
    sv_jobs.run_daily_fetch_all_doors(spark, small, fetch_dir, day)
    lines = spark.read.text(fetch_dir)
    assert lines.count() == read_table(spark, small, "sensors").count()
    assert lines.select("run_date").distinct().count() == 1

    env_dir = tempfile.mkdtemp(prefix="envelopes-")
    published = sv_jobs.write_day_envelopes(spark, small, env_dir)
    assert spark.read.text(env_dir).count() == published.count()


def test_catalog_refresh_upserts_by_door(spark, small):
    catalog = tempfile.mkdtemp(prefix="catalog-")
    n_first = pv_jobs.run_refresh_sensor_profiles(spark, small, catalog).count()
    second = pv_jobs.run_refresh_sensor_profiles(spark, small, catalog)
    n_doors = read_table(spark, small, "sensors").count()
    assert n_first == second.count() == n_doors
    assert second.select("door_name").distinct().count() == n_doors


def test_results_do_not_depend_on_partitioning(spark, small):
    from doorcount.plans.jobs import JOBS

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = sorted(map(tuple, JOBS["curate_door_readings"](spark, small).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(tuple, JOBS["curate_door_readings"](spark, small).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_clean_passages_writer_splits_every_row(spark, small):
    from doorcount.plans.footfall import clean_passages, write_clean_passages

    target, aside = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="aside-")
    written = write_clean_passages(spark, small, target, aside)
    want = clean_passages(spark, small)
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    passages = read_table(spark, small, "passages")
    kept_ids = written.select("passage_id")
    set_aside = spark.read.parquet(aside)
    assert passages.join(kept_ids, "passage_id", "left_anti").count() == set_aside.count()


def test_merged_feeds_upsert_matches_the_batch_merge(spark, small):
    from doorcount.plans.service import merge_provider_feeds, run_merge_provider_feeds

    export = read_table(spark, small, "readings")
    api = read_table(spark, small, "visit_payloads")
    target = tempfile.mkdtemp(prefix="unified-")
    run_merge_provider_feeds(spark, export.where("open_date < date'2026-02-15'"),
                             api.where("fetched_at < timestamp_ntz'2026-02-15 00:00:00'"), target)
    table = run_merge_provider_feeds(spark, export.where("open_date >= date'2026-02-15'"),
                                     api.where("fetched_at >= timestamp_ntz'2026-02-15 00:00:00'"),
                                     target)
    want = merge_provider_feeds(spark, small)
    got = table.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
