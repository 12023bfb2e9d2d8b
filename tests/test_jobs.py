"""Batch entry points: arguments, validation, overwrite, publishing, storing."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from affinity.jobs import install_history, item_neighbors, neighbor_lists
from affinity.operators import events as E
from affinity.plans import neighbors as N
from affinity.sources import (
    UsageSchemaError,
    bind_installs,
    read_table,
    table_path,
    usage_schema_check,
)
from tests.support import assert_same_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="jobs-", dir="/tmp")


def test_wrong_arguments_print_usage_and_write_nothing(capsys):
    assert item_neighbors.main(["only-one"]) == 2
    assert neighbor_lists.main([]) == 2
    assert "usage" in capsys.readouterr().out


def test_neighbor_job_writes_the_ranking_and_reruns_cleanly(spark, sf0001):
    out = f"{scratch()}/neighbors"
    first, volume = item_neighbors.run(spark, table_path(sf0001, "app_runs"), out)
    expected = N.item_neighbors_query(spark, sf0001).toPandas()
    assert_same_rows(first.toPandas(), expected)
    assert volume == N.pair_volume_query(spark, sf0001).first()["pair_occurrences"]
    again, _ = item_neighbors.run(spark, table_path(sf0001, "app_runs"), out)
    assert_same_rows(again.toPandas(), expected)


def test_list_job_gives_the_same_rows(spark, sf0001):
    written, _ = neighbor_lists.run(spark, table_path(sf0001, "app_runs"), f"{scratch()}/lists")
    assert_same_rows(written.toPandas(), N.item_neighbors_query(spark, sf0001).toPandas())


def test_schema_is_checked_before_any_work(spark):
    folder = scratch()
    spark.createDataFrame([("u", "a", 1.5, "game_x")], "aid string, pkgname string, uptime double, gp string").write.parquet(
        f"{folder}/runs"
    )
    with pytest.raises(UsageSchemaError):
        item_neighbors.run(spark, f"{folder}/runs", f"{folder}/out")
    spark.createDataFrame([("u", "a", "game_x")], "aid string, pkgname string, gp string").write.parquet(f"{folder}/r2")
    with pytest.raises(UsageSchemaError):
        item_neighbors.run(spark, f"{folder}/r2", f"{folder}/out2")


def test_schema_report(spark):
    df = spark.createDataFrame([], "aid string, pkgname string, uptime decimal(10,2), extra int")
    rows = {r["column"]: (r["found_type"], r["ok"]) for r in usage_schema_check(spark, df).collect()}
    assert rows == {"aid": ("string", True), "pkgname": ("string", True), "gp": (None, False),
                    "uptime": ("decimal(10,2)", False)}
    ok = spark.createDataFrame([], "aid string, pkgname string, uptime string, gp string")
    assert all(r["ok"] for r in usage_schema_check(spark, ok).collect())


def test_unreadable_times_are_set_aside(spark):
    from affinity.operators.usage import split_unreadable_times

    # Made-up usage rows with text times, some malformed on purpose.
    runs = spark.createDataFrame(
        [("u1", "A", "12", "game_x"), ("u1", "B", "12.0", "game_x"), ("u1", "C", "", "game_x"),
         ("u1", "D", None, "game_x"), ("u1", "E", "7", "game_x")],
        "aid string, pkgname string, uptime string, gp string",
    )
    usage, rejected = split_unreadable_times(runs)
    assert sorted(r["pkgname"] for r in rejected.collect()) == ["B", "C"]
    assert {r["item_id"]: r["usage_time"] for r in usage.collect()} == {"A": 12, "D": None, "E": 7}


def test_daily_install_merge_equals_one_merge(spark, sf0001):
    raw = read_table(spark, sf0001, "app_installs")
    root = f"{scratch()}/installs"
    as_of = datetime(2026, 12, 1)
    days = sorted(r["dt"] for r in raw.select("dt").distinct().collect())
    state = None
    for day in days:
        state = install_history.apply_day(spark, raw, root, day, as_of=as_of)
    expected = E.install_history(bind_installs(raw), as_of).toPandas()
    assert_same_rows(state.toPandas(), expected)
    rerun = install_history.apply_day(spark, raw, root, days[-1], as_of=as_of)
    assert_same_rows(rerun.toPandas(), expected)


def test_install_merge_expires_old_pairs(spark):
    state = spark.createDataFrame(
        [("u1", "A", datetime(2026, 10, 1)), ("u1", "B", datetime(2026, 11, 20))],
        "user_id string, item_id string, last_install_ts timestamp_ntz",
    )
    arrivals = spark.createDataFrame(
        [("u1", "B", datetime(2026, 11, 10)), ("u2", "C", datetime(2026, 11, 30)), ("u3", None, datetime(2026, 11, 30))],
        "user_id string, item_id string, install_ts timestamp_ntz",
    )
    merged = E.merge_installs(state, arrivals, datetime(2026, 12, 1))
    got = {(r["user_id"], r["item_id"]): r["last_install_ts"] for r in merged.collect()}
    assert got == {("u1", "B"): datetime(2026, 11, 20), ("u2", "C"): datetime(2026, 11, 30)}
    assert merged.where(F.col("item_id").isNull()).count() == 0


def test_orc_input_and_output_round_trip(spark, sf0001):
    folder = scratch()
    read_table(spark, sf0001, "app_runs").write.orc(f"{folder}/runs_orc")
    written, _ = item_neighbors.run(spark, f"{folder}/runs_orc", f"{folder}/out_orc", fmt="orc", out_fmt="orc")
    assert_same_rows(written.toPandas(), N.item_neighbors_query(spark, sf0001).toPandas())
    assert spark.read.orc(f"{folder}/out_orc").count() == written.count()


def test_command_lines_follow_the_default_format(spark, sf0001):
    folder = scratch()
    read_table(spark, sf0001, "app_runs").write.orc(f"{folder}/runs")
    previous = spark.conf.get("spark.sql.sources.default")
    spark.conf.set("spark.sql.sources.default", "orc")
    try:
        for job in (item_neighbors, neighbor_lists):
            assert job.main([f"{folder}/runs", f"{folder}/out"]) == 0
            written = spark.read.orc(f"{folder}/out").toPandas()
            assert_same_rows(written, N.item_neighbors_query(spark, sf0001).toPandas())
    finally:
        spark.conf.set("spark.sql.sources.default", previous)


def test_late_and_repeated_install_days_lose_nothing(spark):
    day = lambda n: datetime(2026, 11, n)
    raw = spark.createDataFrame(
        [("u", f"app{n}", day(n), day(n).date()) for n in (1, 2, 3, 4)],
        "aid string, pkg string, install_ts timestamp_ntz, dt date",
    )
    root = f"{scratch()}/installs"
    for n in (1, 3, 2, 4, 2):
        state = install_history.apply_day(spark, raw, root, day(n).date())
    assert sorted(r["item_id"] for r in state.collect()) == ["app1", "app2", "app3", "app4"]
