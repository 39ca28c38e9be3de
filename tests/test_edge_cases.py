"""Edge cases on hand-built rows: keys, codes, rules, labels, filters and schema drift."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ingot.functions import labels
from ingot.operators import keys, merge
from ingot.operators.dedup import first_loaded
from ingot.plans import dimensions as dims
from ingot.plans.fact import fact_rows
from ingot.plans.staging import stage_orders
from tests.builders import feed, ts


def test_gapless_numbering_is_a_total_order_under_skew(spark):
    # A third of the rows share one first-column value; NULLs sort first.
    rng = random.Random(7)
    rows = [("hot", i) for i in range(600)] + [(f"k{rng.randint(0, 999):03d}", i) for i in range(1200)]
    rows += [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, n long")
    numbered = keys.number_rows(df, ["k", "n"], "key", start=10, partitions=7).collect()
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1]))
    got = sorted(numbered, key=lambda r: r["key"])
    assert [r["key"] for r in got] == list(range(11, 11 + len(rows)))
    assert [(r["k"], r["n"]) for r in got] == expected


def test_null_status_and_zero_are_two_members_never_repeated(spark):
    first = stage_orders(feed(spark, [dict(record_id=1, creation_timestamp=ts("2024-01-01 09:00"),
                                           status_code=None)]))
    second = stage_orders(feed(spark, [dict(record_id=2, creation_timestamp=ts("2024-01-02 09:00"), status_code=0),
                                       dict(record_id=3, creation_timestamp=ts("2024-01-02 10:00"),
                                            status_code=None)]))
    stored = dims.update_dimension(dims.STATUS, None, first)
    stored = stored.unionByName(dims.update_dimension(dims.STATUS, stored, second))
    again = dims.update_dimension(dims.STATUS, stored, second)
    assert sorted((r["approval_key"], r["status_code"], r["status_detail"]) for r in stored.collect()) == [
        (1, None, "Unknown"), (2, 0, "Cancelled")]
    assert again.count() == 0


def test_new_user_with_two_emails_gets_one_account_with_the_earlier_email(spark):
    staged = stage_orders(feed(spark, [
        dict(record_id=2, creation_timestamp=ts("2024-01-02 09:00"), user_email="late@example.com"),
        dict(record_id=1, creation_timestamp=ts("2024-01-01 09:00"), user_email="early@example.com"),
        dict(record_id=3, creation_timestamp=ts("2023-12-31 09:00"), user_email=None)]))
    got = dims.build_dimension(dims.CUSTOMER, staged).collect()
    assert [(r["account_key"], r["user_identifier"], r["user_email"]) for r in got] == [
        (1, "A", "early@example.com")]


def test_padded_validity_is_one_category_and_one_fact_row_per_order(spark):
    landed = feed(spark, [
        dict(record_id=1, creation_timestamp=ts("2024-01-01 09:00"), time_validity="GTC"),
        dict(record_id=2, creation_timestamp=ts("2024-01-01 10:00"), time_validity="IOC"),
        dict(record_id=3, creation_timestamp=ts("2024-01-01 11:00"), time_validity=" GTC")])
    built = dims.build_all(stage_orders(landed))
    assert built["dim_category"].count() == 2
    assert fact_rows(stage_orders(first_loaded(landed)), built).count() == 3


def test_net_position_rule(spark):
    df = spark.createDataFrame(
        [(19, "BUY", 10.0, 2.0, 100.0), (18, "BUY", 10.0, 2.0, 100.0), (19, "SELL", 10.0, 2.0, 100.0),
         (18, "SELL", 10.0, 2.0, 100.0), (5, "BUY", 10.0, 2.0, 100.0), (19, "BUY", 10.0, 2.0, 0.0)],
        "k int, d string, b double, f double, p double")
    got = [r[0] for r in df.select(labels.net_position_change("k", "d", "b", "f", "p")).collect()]
    assert got == [9.98, 10.0, -10.0, -10.0, None, None]


def test_stage_profile_and_status_labels(spark):
    days = spark.createDataFrame([(n,) for n in [1, 2, 7, 8, 30, 31]], "n int")
    assert [r[0] for r in days.select(labels.account_stage("n")).collect()] == [
        "New Account", "First Week", "First Week", "First Month", "First Month", "Established"]
    orders = spark.createDataFrame([(4, 1), (5, 1), (9, 2), (10, 1), (10, 2)], "n int, p int")
    assert [r[0] for r in orders.select(labels.activity_profile("n", "p")).collect()] == [
        "Low Activity", "Moderate Activity", "Moderate Activity", "Single Product Active", "Diversified Active"]
    rates = spark.createDataFrame([(6, 10), (7, 10), (9, 10)], "c int, t int")
    got = rates.select(labels.account_status(labels.safe_ratio("c", "t"), "t")).collect()
    assert [r[0] for r in got] == ["Needs Review", "Moderate Success", "High Success"]
    codes = spark.createDataFrame([(9, "buy", "STOP")], "s int, d string, t string")
    row = codes.select(labels.status_label("s"), labels.side_label("d"), labels.type_label("t")).first()
    assert tuple(row) == ("Unknown", "Unknown", "Unknown")


def test_schema_drift(spark):
    target = spark.createDataFrame([(1, "a")], "id long, name string")
    batch = spark.createDataFrame([("b", 2, "x")], "name string, id long, extra string")
    ignored = merge.append_with_schema_ignore(target, batch)
    assert ignored.columns == ["id", "name"] and ignored.count() == 2
    synced = merge.schema_sync(target, batch)
    assert synced.columns == ["name", "id", "extra"]
    assert sorted(tuple(r) for r in synced.collect()) == [("a", 1, None), ("b", 2, "x")]


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k long, v string")
    new = spark.createDataFrame([(1, "new"), (3, "add")], "k long, v string")
    got = sorted(tuple(r) for r in merge.merge_upsert(target, new, ["k"]).collect())
    assert got == [(1, "new"), (2, "keep"), (3, "add")]


def test_first_loaded_copy_wins(spark):
    landed = feed(spark, [
        dict(record_id=1, creation_timestamp=ts("2024-01-01 09:00"), status_code=2,
             loaded_at=ts("2024-01-02 01:00"), run_key_ref="b"),
        dict(record_id=1, creation_timestamp=ts("2024-01-01 09:00"), status_code=1,
             loaded_at=ts("2024-02-02 01:00"), run_key_ref="a"),
        dict(record_id=1, creation_timestamp=ts("2024-01-01 09:00"), status_code=0,
             loaded_at=ts("2024-01-02 01:00"), run_key_ref="c")])
    got = first_loaded(landed).collect()
    assert len(got) == 1 and got[0]["run_key_ref"] == "b" and got[0]["status_code"] == 2


def test_plans_keep_python_out_and_number_in_parallel(spark, sf001):
    from ingot import jobs
    plan = jobs.daily_account_positions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    customers = jobs.dim_customer(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in customers


def test_feed_validation_routes_rows_in_one_pass(spark, tmp_path):
    from ingot.plans import staging
    # Made-up landing rows: one clean order and one with a negative fee and an unknown side.
    landed = feed(spark, [dict(record_id=1, creation_timestamp=ts("2024-01-01 09:00")),
                          dict(record_id=2, creation_timestamp=ts("2024-01-01 10:00"), fee_amount=-1,
                               order_direction="buy")])
    tagged = staging.tag_feed_rows(landed, dt.datetime(2024, 4, 1, 6))
    staged_path, quarantine_path = staging.route_feed(tagged, str(tmp_path / "validated"))
    assert [r["record_id"] for r in spark.read.parquet(staged_path).collect()] == [1]
    bad = spark.read.parquet(quarantine_path).collect()
    assert [(r["record_id"], list(r["failed_rules"])) for r in bad] == [
        (2, ["accepted:order_direction", "nonnegative:fee_amount"])]


def test_high_water_filter_and_null_safe_members(spark):
    new = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 3))],
                                "k long, t timestamp_ntz")
    stored = spark.createDataFrame([(9, dt.datetime(2024, 1, 2))], "k long, t timestamp_ntz")
    assert merge.after_high_water(new, None, "t").count() == 2
    assert merge.after_high_water(new, stored.where("false"), "t").count() == 2
    assert [r["k"] for r in merge.after_high_water(new, stored, "t").collect()] == [2]
    batch = spark.createDataFrame([(None,), ("x",), ("y",)], "code string")
    known = spark.createDataFrame([(None,), ("x",)], "code string")
    assert [r["code"] for r in merge.new_members(batch, known, ["code"]).collect()] == ["y"]
    appended = merge.incremental_append(spark.createDataFrame([(1, "a")], "k long, v string"),
                                        spark.createDataFrame([("b", 2)], "v string, k long"))
    assert [tuple(r) for r in appended.orderBy("k").collect()] == [(1, "a"), (2, "b")]


def test_store_reads_days_from_folders_and_names_views(spark, tmp_path):
    from ingot.plans import warehouse
    store = warehouse.Store(str(tmp_path / "store"))
    report = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 3))],
                                   "account_key long, status_date date")
    store.write_days(report, "daily_transaction_status", "status_date")
    assert sorted(store.partition_values(spark, "daily_transaction_status", "status_date")) == [
        "2024-01-01", "2024-01-03"]
    store.overwrite_days(spark.createDataFrame([(3, dt.date(2024, 1, 3))], "account_key long, status_date date"),
                         "daily_transaction_status", "status_date")
    assert sorted(r["account_key"] for r in store.read(spark, "daily_transaction_status").collect()) == [1, 3]
    assert store.register_views(spark) == ["daily_transaction_status"]
    assert spark.sql("SELECT count(*) FROM daily_transaction_status").first()[0] == 2


def test_registry_enrichment_takes_the_newest_exact_match(spark):
    # Made-up providers for the test.
    members = spark.createDataFrame(
        [(1, "ALPHA", "ALPHA", True, dt.datetime(2024, 1, 1), "Active"),
         (2, "BETA", "BETA", True, dt.datetime(2024, 1, 2), "Active"),
         (3, "GAMMA", "GAMMA", True, dt.datetime(2024, 1, 3), "Active")],
        "provider_key long, provider_code string, provider_name string, is_active boolean, "
        "insert_timestamp timestamp_ntz, provider_status string")
    registry = spark.createDataFrame(
        [("ALPHA", "Alpha Old", True, "Active", dt.datetime(2020, 1, 1)),
         ("ALPHA", "Alpha New", False, "Suspended", dt.datetime(2023, 1, 1)),
         ("beta", None, None, "Active", dt.datetime(2022, 1, 1)),
         ("GAMMA ", "Gamma", True, "Active", dt.datetime(2022, 1, 1)),
         ("DELTA", "Delta", True, "Retired", dt.datetime(2022, 1, 1))],
        "provider_code string, provider_name string, is_active boolean, provider_status string, "
        "onboarded_at timestamp_ntz")
    got = sorted(tuple(r) for r in dims.enrich_providers(members, registry)
                 .select("provider_key", "provider_name", "is_active", "provider_status").collect())
    assert got == [(1, "Alpha New", False, "Suspended"), (2, "BETA", None, None), (3, "GAMMA", None, None)]
