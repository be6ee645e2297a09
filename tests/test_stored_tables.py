"""Jobs that change stored tables: refreshes, erasure and loads from SQL text."""

from __future__ import annotations

import os

import pytest

from starweave import session as sw_session
from starweave.operators import loads
from starweave.operators.loads import TableSpec
from starweave.plans import arrivals, erasure, ports, refresh, sql_loads
from starweave.sources.tables import read_table


def test_a_late_delivery_replaces_its_month_only(spark, odd):
    found = refresh.run_arrivals_month_refresh(spark, odd)
    fact = arrivals.run_arrivals_fact(spark, odd)
    plain = found.drop("file_year", "file_month", "delivery")
    assert plain.exceptAll(fact).isEmpty() and fact.exceptAll(plain).isEmpty()
    assert found.where("delivery <> IF(file_year = 2016 AND file_month = 4, 2, 1)").isEmpty()
    raw = read_table(spark, odd, "arrival_records")
    with pytest.raises(ValueError, match="no rows"):
        refresh.deliver(raw.limit(0), raw, raw, "/nowhere", 3)


def test_erased_user_leaves_no_row(spark, odd):
    report = {r.table_name: r for r in erasure.run_erase_user(spark, odd).collect()}
    assert set(report) == {*erasure.USER_COLUMNS, "time"}
    assert all(r.rows_before - r.rows_removed == r.rows_after for r in report.values())
    events = read_table(spark, odd, "app_events")
    assert report["app_events"].rows_removed == events.where("userId = '77'").count() > 0
    assert report["time"].rows_removed == report["songplays"].rows_removed > 0
    assert {r.rows_removed for r in erasure.run_erase_user(spark, odd, user_id=-5).collect()} == {0}


def test_texts_load_in_order_and_append_or_replace(spark, odd):
    rows = {(r.run, r.table_name): r.row_count for r in sql_loads.run_sql_text_load(spark, odd).collect()}
    events = read_table(spark, odd, "app_events")
    assert rows[1, "page_visits"] == events.count()
    assert rows[1, "pages"] == events.select("page", "method").distinct().count()
    assert [rows[2, t] / rows[1, t] for t in ("page_visits", "pages", "locations", "visit_days")] == [2, 1, 2, 1]
    bad = sql_loads.SqlLoad(TableSpec("t", "a int"), "SELECT 1", "merge")
    with pytest.raises(ValueError, match="unknown load mode"):
        sql_loads.run_loads(spark, "nowhere", [bad])


def test_ports_by_hand(spark):
    lines = spark.createDataFrame(list(enumerate([
        "value $i94prtl", "\t'AAA'\t=\t'NORTH, PORT, NP  '", " 'BBB' = 'NO STATE'", "/* 'x' */",
        "'AAA' = 'AGAIN, XX'", "'CCC' = 'O''HARE, IL' ;  ", "'DDD' = 'AFTER, ZZ'"], 1)), "line_no long, line string")
    records = spark.createDataFrame([("AAA",), ("ZZZ",), ("ZZZ",), (None,)], "i94port string")
    airports = spark.createDataFrame([("K2", "Second", "AAA"), ("K1", "First", "AAA"), ("K3", "None", None)],
                                     "ident string, name string, iata_code string")
    assert {tuple(r) for r in ports.port_dimension(records, lines, airports).collect()} == {
        ("AAA", "NORTH, PORT", "NP", True, 2, "K1", "First"), ("BBB", "NO STATE", None, True, 0, None, None),
        ("CCC", "O''HARE", "IL", True, 0, None, None), ("ZZZ", None, None, False, 0, None, None)}


def test_jobs_store_parquet_packed_by_zstd(spark, tmp_path):
    sw_session.configure(spark)
    loads.write_parquet(spark.range(3), str(tmp_path / "t"))
    assert [f for f in os.listdir(tmp_path / "t") if f.endswith(".zstd.parquet")]
