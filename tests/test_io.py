"""Loading, storing, exporting and streaming: round trips and restart laws."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.dates import parse_timestamp
from marketlens.plans import build
from marketlens.plans.model import MarketModel
from marketlens.sources import load
from marketlens.sources.raw import RawTables
from marketlens.sources.schemas import RAW_TABLES, raw_schema
from marketlens.sources.storage import table_fingerprint
from marketlens.streaming import items as streams

from conftest import assert_same_rows, spark_rows


def test_load_quarantines_bad_timestamps_and_is_repeatable(spark, sf01, scratch_dir):
    first = {r["table_name"]: r for r in load.load_raw_tables(spark, sf01, "io_raw", scratch_dir).collect()}
    assert set(first) == set(RAW_TABLES)
    for r in first.values():
        assert r["rows_loaded"] + r["rows_quarantined"] == r["rows_read"]
    raw = RawTables.from_folder(spark, sf01)
    for t in RAW_TABLES:
        assert first[t]["rows_read"] == raw[t].count()
    # Tables without timestamp text never quarantine.
    assert first["shop_sellers"]["rows_quarantined"] == 0
    # Invalid review answer times are in the source data and must be set aside.
    assert first["shop_order_reviews"]["rows_quarantined"] > 0
    q = spark.table("io_raw.shop_order_reviews_quarantine")
    assert q.filter(F.col("review_answer_timestamp").rlike(r"^\d{4}-\d{2}-\d{2}")).count() < q.count()
    before = table_fingerprint(spark.table("io_raw.shop_orders"))
    load.load_raw_tables(spark, sf01, "io_raw", scratch_dir)
    assert table_fingerprint(spark.table("io_raw.shop_orders")) == before


def test_load_accounts_for_every_odd_row(spark, odd_dir, scratch_dir):
    out = {r["table_name"]: r for r in load.load_raw_tables(spark, odd_dir, "odd_raw", scratch_dir).collect()}
    raw = RawTables.from_folder(spark, odd_dir)
    for t in RAW_TABLES:
        assert out[t]["rows_read"] == raw[t].count()
        assert spark.table(f"odd_raw.{t}").count() == out[t]["rows_loaded"]
        assert spark.table(f"odd_raw.{t}_quarantine").count() == out[t]["rows_quarantined"]


def test_resume_loads_only_missing_or_incomplete(spark, sf001, scratch_dir):
    first = {r["table_name"]: r["action"] for r in load.resume_raw_load(spark, sf001, "rs_raw", scratch_dir).collect()}
    assert set(first.values()) == {"loaded"}
    second = {r["table_name"]: r["action"] for r in load.resume_raw_load(spark, sf001, "rs_raw", scratch_dir).collect()}
    assert set(second.values()) == {"kept"}


def test_resume_finishes_an_interrupted_load(spark, sf001, scratch_dir):
    # An interrupted run: three tables stored, one of them only partly; the rest never written.
    done = ["shop_orders", "shop_customers", "shop_sellers"]
    for t in done:
        load._load_one(spark, sf001, t, "ri_raw", scratch_dir)
    good_half, _ = load.split_locations(spark, "ri_raw", "shop_orders", scratch_dir, load.default_buckets(spark))
    spark.read.parquet(os.path.join(sf001, "shop_orders.parquet")).limit(3).write.mode("overwrite").parquet(good_half)
    out = {r["table_name"]: r for r in load.resume_raw_load(spark, sf001, "ri_raw", scratch_dir).collect()}
    assert out["shop_customers"]["action"] == "kept" and out["shop_sellers"]["action"] == "kept"
    assert out["shop_orders"]["action"] == "loaded"
    assert all(out[t]["action"] == "loaded" for t in RAW_TABLES if t not in done)
    full = {r["table_name"]: r["rows_loaded"] for r in load.load_raw_tables(spark, sf001, "ri_full", scratch_dir).collect()}
    assert {t: r["rows"] for t, r in out.items()} == full
    for t in RAW_TABLES:
        assert table_fingerprint(spark.table(f"ri_raw.{t}")) == table_fingerprint(spark.table(f"ri_full.{t}"))


def test_check_sources_reports_missing_tables(spark, sf001, scratch_dir):
    for t in RAW_TABLES[:-1]:
        spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).write.parquet(os.path.join(scratch_dir, f"{t}.parquet"))
    rows = {r["table_name"]: (r["present"], r["readable"]) for r in load.check_sources(spark, scratch_dir).collect()}
    assert rows.pop(RAW_TABLES[-1]) == (False, False)
    assert set(rows.values()) == {(True, True)}


def test_check_catalog_sources_after_a_partial_load(spark, sf001, scratch_dir):
    for t in RAW_TABLES[:3]:
        load._load_one(spark, sf001, t, "cs_raw", scratch_dir)
    rows = {r["table_name"]: (r["present"], r["readable"]) for r in
            load.check_catalog_sources(spark, "cs_raw").collect()}
    assert all(rows[t] == (True, True) for t in RAW_TABLES[:3])
    assert all(rows[t] == (False, False) for t in RAW_TABLES[3:])
    assert set(load.check_catalog_sources(spark, "no_such_database").toPandas()["present"]) == {False}


def test_build_stores_marts_and_gates_on_errors(spark, sf01, scratch_dir):
    run = build.run_build(spark, RawTables.from_folder(spark, sf01), "bm_marts", scratch_dir)
    counts = {r["mart"]: r["rows"] for r in run.marts.collect()}
    lazy = MarketModel.from_folder(spark, sf01)
    for name, n in counts.items():
        assert spark.table(f"bm_marts.{name}").count() == n == lazy.get(name).count()
    assert len(run.report) == 57 and spark.table("bm_marts.quality_report").count() == 57
    # The source data has items whose order is missing, so an error check fails.
    assert run.failed
    with pytest.raises(build.QualityGateError):
        run.raise_for_status()
    # Rebuilding from unchanged inputs gives identical tables.
    before = table_fingerprint(spark.table("bm_marts.dim_seller"))
    build.run_build(spark, RawTables.from_folder(spark, sf01), "bm_marts", scratch_dir)
    assert table_fingerprint(spark.table("bm_marts.dim_seller")) == before
    # Staged views are published by name.
    assert spark.table("stg_orders").count() == lazy.stg_orders.count()


def test_csv_export_round_trips_awkward_text(spark, scratch_dir):
    # Made-up text for the test: commas, quotes, line breaks, accents, emoji, spaces, empty text and NULLs.
    rows = [("a,b", 'say "hi"', 1.5), ("line\nbreak", "São Paulo ✓", None), ("", None, 1.0e7),
            ("  padded  ", "x", -0.001), (None, "", 0.0)]
    df = spark.createDataFrame(rows, "k string, v string, x double")
    written = build.export_csv({"t": df}, scratch_dir)
    assert written == [("t", 5)]
    back = build.read_exported_csv(spark, os.path.join(scratch_dir, "t"), df.schema)
    assert sorted(map(repr, spark_rows(back))) == sorted(map(repr, spark_rows(df)))


def test_mart_csv_export_round_trips(spark, sf001, scratch_dir):
    m = MarketModel.from_folder(spark, sf001)
    marts = m.marts()
    written = dict(build.export_csv(marts, scratch_dir))
    for name, df in marts.items():
        back = build.read_exported_csv(spark, os.path.join(scratch_dir, name), df.schema)
        assert written[name] == df.count()
        assert_same_rows(spark_rows(back), spark_rows(df), rel=0)


def test_profile_is_written_once(spark, sf001, scratch_dir):
    raw = RawTables.from_folder(spark, sf001)
    target = os.path.join(scratch_dir, "profile")
    os.makedirs(target)  # an existing empty folder counts as absent
    first = build.write_profile_once(spark, raw, target).collect()
    assert first and all(r["written"] for r in first)
    snapshot = {f: open(os.path.join(target, f), "rb").read() for f in os.listdir(target)}
    second = build.write_profile_once(spark, raw, target).collect()
    assert len(second) == len(first) and not any(r["written"] for r in second)
    assert {f: open(os.path.join(target, f), "rb").read() for f in os.listdir(target)} == snapshot


def _split_items(spark, src, dst, parts=4):
    """Copy the items table into a folder of several files, as a stream would receive them."""
    items = spark.read.parquet(os.path.join(src, "shop_order_items.parquet"))
    folder = os.path.join(dst, "shop_order_items.parquet")
    items.repartition(parts).write.parquet(folder)
    return items


def test_stream_staging_restarts_without_loss_or_duplicates(spark, sf01, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    items = _split_items(spark, sf01, src)
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    q = streams.start_items_staging(spark, src, sink, ck, max_files_per_trigger=1)
    q.awaitTermination()
    q = streams.start_items_staging(spark, src, sink, ck, max_files_per_trigger=1)
    q.awaitTermination()
    staged = spark.read.parquet(sink)
    expected = MarketModel(RawTables({"shop_order_items": items})).stg_order_items
    assert_same_rows(spark_rows(staged), spark_rows(expected), rel=0)


def test_stream_staging_partial_then_resume(spark, sf01, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    items = _split_items(spark, sf01, src, parts=3)
    files = sorted(f for f in os.listdir(os.path.join(src, "shop_order_items.parquet")) if f.endswith(".parquet"))
    # Run on a folder holding only the first file, then add the rest and resume.
    partial = os.path.join(scratch_dir, "partial", "shop_order_items.parquet")
    os.makedirs(partial)
    shutil.copy(os.path.join(src, "shop_order_items.parquet", files[0]), partial)
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    streams.start_items_staging(spark, os.path.dirname(partial), sink, ck).awaitTermination()
    for f in files[1:]:
        shutil.copy(os.path.join(src, "shop_order_items.parquet", f), partial)
    streams.start_items_staging(spark, os.path.dirname(partial), sink, ck).awaitTermination()
    assert spark.read.parquet(sink).count() == items.count()


def test_stream_revenue_equals_batch_fact(spark, sf01, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    _split_items(spark, sf01, src, parts=3)
    model = MarketModel.from_folder(spark, sf01)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    streams.start_seller_month_revenue(spark, src, model.stg_orders, out, ck, max_files_per_trigger=1).awaitTermination()
    # Restart on the same checkpoint: nothing is counted twice.
    result = streams.stream_seller_month_revenue(spark, src, model.stg_orders, out, ck)
    assert_same_rows(spark_rows(result), spark_rows(model.fact_seller_month))


def test_single_file_table_streams(spark, sf001, scratch_dir):
    df = streams.stream_order_items_staging(spark, sf001, os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "c"))
    assert df.count() == spark.read.schema(raw_schema("shop_order_items")).parquet(
        os.path.join(sf001, "shop_order_items.parquet")).count()


def test_csv_raw_tables_keep_awkward_text(spark, scratch_dir):
    # Made-up rows for the test: quoted comma, doubled quote, embedded line break, accents and a zip with a
    # leading zero; a stray text file sits beside the tables.
    reviews = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
               'review_creation_date,review_answer_timestamp\n'
               'r1,o1,5,"Ótimo, muito bom","disse ""obrigado""\ne voltou",2021-01-01 00:00:00,2021-01-02 10:00:00\n'
               'r2,o2,1,,,2021-01-03 00:00:00,\n')
    sellers = "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,são paulo ,SP\n"
    for name, text in (("shop_order_reviews.csv", reviews), ("shop_sellers.csv", sellers), ("notes.txt", "x")):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    raw = RawTables.from_csv_folder(spark, scratch_dir)
    rv = {r["review_id"]: r for r in raw["shop_order_reviews"].collect()}
    assert rv["r1"]["review_comment_title"] == "Ótimo, muito bom"
    assert rv["r1"]["review_comment_message"] == 'disse "obrigado"\ne voltou'
    assert rv["r2"]["review_comment_message"] is None and rv["r2"]["review_answer_timestamp"] is None
    s = raw["shop_sellers"].first()
    assert (s["seller_zip_code_prefix"], s["seller_city"]) == (1037, "são paulo ")


def test_loaded_tables_are_bucketed_for_shuffle_free_joins(spark, sf01, scratch_dir, capsys):
    load.load_raw_tables(spark, sf01, "bk_raw", scratch_dir, buckets=8)
    loaded = MarketModel(RawTables.from_catalog(spark, "bk_raw"))
    direct = MarketModel.from_folder(spark, sf01)
    assert_same_rows(spark_rows(loaded.fact_sales), spark_rows(direct.fact_sales), rel=0)
    assert_same_rows(spark_rows(loaded.dim_payments), spark_rows(direct.dim_payments))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        MarketModel(RawTables.from_catalog(spark, "bk_raw")).fact_sales.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert "Exchange hashpartitioning(order_id" not in plan


def test_csv_landing_folder_loads_like_parquet(spark, sf001, scratch_dir):
    raw = RawTables.from_folder(spark, sf001)
    landing = os.path.join(scratch_dir, "landing")
    for t in RAW_TABLES:
        raw[t].write.options(**build.CSV_OPTIONS).csv(os.path.join(landing, f"{t}.csv"))
    checks = {r["table_name"]: (r["present"], r["readable"]) for r in
              load.check_sources(spark, landing, source_format="csv").collect()}
    assert set(checks.values()) == {(True, True)}
    from_csv = {r["table_name"]: r for r in load.load_raw_tables(
        spark, landing, "csv_raw", scratch_dir, source_format="csv").collect()}
    from_parquet = {r["table_name"]: r for r in load.load_raw_tables(spark, sf001, "pq_raw", scratch_dir).collect()}
    assert from_csv == from_parquet
    for t in RAW_TABLES:
        assert_same_rows(spark_rows(spark.table(f"csv_raw.{t}")), spark_rows(spark.table(f"pq_raw.{t}")), rel=0)


def test_continuous_staging_picks_up_new_files_and_stops(spark, sf01, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    items = _split_items(spark, sf01, src, parts=2)
    files = sorted(f for f in os.listdir(os.path.join(src, "shop_order_items.parquet")) if f.endswith(".parquet"))
    landing = os.path.join(scratch_dir, "landing", "shop_order_items.parquet")
    os.makedirs(landing)
    shutil.copy(os.path.join(src, "shop_order_items.parquet", files[0]), landing)
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    q = streams.start_items_staging(spark, os.path.dirname(landing), sink, ck, available_now=False,
                                    trigger_interval="1 second")
    try:
        q.processAllAvailable()
        shutil.copy(os.path.join(src, "shop_order_items.parquet", files[1]), landing)
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(sink).count() == items.count()


def test_resumed_load_keeps_the_bucket_count_of_stored_files(spark, sf01, scratch_dir):
    load.load_raw_tables(spark, sf01, "bc_raw", scratch_dir, buckets=4)
    items = [f for f in glob.glob(f"{scratch_dir}/bc_raw/shop_order_items/**/*.parquet", recursive=True)]
    assert len(items) <= 2 * 4  # loaded and quarantined rows of each bucket
    with open(items[0], "r+b") as f:  # corrupted on purpose: the load must notice and replace it
        f.truncate(100)
    actions = dict(load.resume_raw_load(spark, sf01, "bc_raw", scratch_dir, buckets=8).select("table_name", "action").collect())
    assert {t for t, action in actions.items() if action == "loaded"} == {"shop_order_items"}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = [t["shop_order_items"].join(t["shop_orders"], "order_id").count()
                  for t in (RawTables.from_catalog(spark, "bc_raw"), RawTables.from_folder(spark, sf01))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert joined[0] == joined[1] > 0


def test_fingerprint_sees_a_value_move_to_a_null_column(spark):
    a = spark.createDataFrame([("x", None)], "a string, b string")
    b = spark.createDataFrame([(None, "x")], "a string, b string")
    assert table_fingerprint(a) != table_fingerprint(b)


def test_timestamp_text_with_a_line_break_is_invalid(spark):
    df = spark.createDataFrame([("2020-01-01\n",), ("2020-01-01",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp("t")).collect()] == [True, False]


def test_bare_jobs_leave_shared_tables_alone(spark, sf001, scratch_dir):
    jobs.build_marts(spark, sf001, scratch_dir)
    before = spark.table("marketlens_marts.fact_sales").inputFiles()
    jobs.export_marts_csv(spark, sf001)
    assert spark.table("marketlens_marts.fact_sales").inputFiles() == before


def test_malformed_csv_records_are_quarantined_with_their_text(spark, sf001, scratch_dir):
    raw = RawTables.from_folder(spark, sf001)
    landing = os.path.join(scratch_dir, "landing")
    for t in RAW_TABLES:
        raw[t].limit(5).coalesce(1).write.options(**build.CSV_OPTIONS).csv(os.path.join(landing, f"{t}.csv"))
    # Made up for the test: a zip prefix with letters, and a record that ends early.
    broken = ["s1,12x4,santos,SP", "s2,123"]
    with open(os.path.join(landing, "shop_sellers.csv", "more.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(["seller_id,seller_zip_code_prefix,seller_city,seller_state", *broken, "s3,77,santos,SP", ""]))
    report = {r["table_name"]: r for r in load.load_raw_tables(
        spark, landing, "broken_raw", scratch_dir, source_format="csv").collect()}
    assert (report["shop_sellers"]["rows_loaded"], report["shop_sellers"]["rows_quarantined"]) == (6, 2)
    assert sorted(r["malformed_record"] for r in spark.table("broken_raw.shop_sellers_quarantine").collect()) == broken
    assert spark.table("broken_raw.shop_sellers").columns == raw["shop_sellers"].columns
    again = load.resume_raw_load(spark, landing, "broken_raw", scratch_dir, source_format="csv").collect()
    assert {r["action"] for r in again} == {"kept"}
