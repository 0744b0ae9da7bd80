"""Rules that the obvious Spark spelling gets wrong, on small invented lines."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from orderlens.operators import clustering
from orderlens.plans import cadence, ingest, items, profiling
from orderlens.plans.recommend import parse_request_n
from orderlens.sources.order_lines import MissingColumnsError, ORDER_LINES_SCHEMA, conform
from tests import fixtures as fx

T0 = dt.datetime(2023, 3, 1, 1, 0)


def line(row, sale, user, item, when, qty=1, *, created="2023-01-01", tier="Gold", gender="F", detail="MAINS",
         category="FOOD", name="Rice", outlet="Cafe, North", brand="A", concept="Resto"):
    return (row, sale, user, created, tier, gender, item, concept, brand, category, detail, name,
            when[:10], when, outlet, "D1", "C1", "T", qty, T0)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        # Made-up lines exercising one rule each.
        line(1, 10, "a", 1, "2023-03-01 08:00:00+08:00", name="\t Tea  "),
        line(2, 11, "a", 2, "2023-03-01 00:00:00Z", detail=None, name="Plain"),
        line(3, 12, "a", 1, "2023-03-01 00:00:00", outlet="Kiosk"),
        line(4, 13, "a", 3, "2023-03-05 10:00:00.250+07:00", qty=-2, outlet="Bar, West, GF"),
        line(5, 14, "b", 1, "2023-03-31 00:00:00+00:00", qty=0, created="2023-04-01 00:00:00"),
        line(6, 15, "b", 1, "2023-02-01 00:00:00+00:00", qty=-1, created="not a date"),
        line(7, None, "c", 1, "2023-03-01 00:00:00+00:00"),
        line(8, 16, None, None, "2023-03-01 00:00:00+00:00"),
    ]
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "row_order bigint, sales_id bigint")
    with pytest.raises(MissingColumnsError):
        conform(df)


def test_rejected_reasons_in_id_order(odd):
    got = {r.row_order: r.reason for r in ingest.rejected_lines(odd).collect()}
    assert got == {7: "sales_id", 8: "user_id,menu_id"}
    assert ingest.accepted_lines(odd).count() + len(got) == odd.count()


def test_copies_are_told_apart_by_a_digest_of_their_content(spark):
    when = "2023-03-01 08:00:00+08:00"
    rows = [
        line(1, 10, "a", 1, when, brand="AB", category="C"),
        line(2, 10, "a", 1, when, brand="A", category="BC"),
        line(3, 10, "a", 1, when, brand=None, category="-"),
        line(4, 10, "a", 1, when, brand="-", category=None),
        line(5, 10, "a", 1, when, brand=None, category="-"),
    ]
    lines = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    assert [r.row_orders for r in profiling.duplicate_line_groups(lines).collect()] == [[3, 5]]
    rate = profiling.duplicate_rate(lines)
    assert [tuple(r) for r in rate.collect()] == [(5, 1, 20.0)]
    plan = rate._jdf.queryExecution().executedPlan().toString()
    shuffled = [step for step in plan.splitlines() if "hashpartitioning" in step]
    assert shuffled and not any("menu_name" in step for step in shuffled)


def test_instants_offsets_and_hours(spark, odd):
    t = fx.normalized(spark, odd)
    s = {r.sales_id: r for r in t.sales.collect()}
    assert s[10].trx_utc == dt.datetime(2023, 3, 1, 0, 0) and s[10].trx_hour == 8
    assert s[11].trx_utc == dt.datetime(2023, 3, 1, 0, 0) and s[11].trx_hour == 0
    assert s[12].trx_utc == dt.datetime(2023, 3, 1, 0, 0)
    assert s[13].trx_utc == dt.datetime(2023, 3, 5, 3, 0, 0, 250000)
    assert (s[12].outlet, s[12].mall) == ("Kiosk", None)
    assert (s[13].outlet, s[13].mall) == ("Bar", "West")


def test_names_strip_unicode_space_and_null_detail_is_kept(spark, odd):
    items = {r.menu_id: r for r in fx.normalized(spark, odd).items.collect()}
    assert items[1].menu_name == "tea"
    assert 2 in items and items[2].menu_category_detail is None


def test_two_bills_at_one_instant_give_zero_gap(spark, odd):
    gaps = {r.sales_id: r.gap_us for r in cadence.user_bill_gaps(fx.normalized(spark, odd)).collect() if r.user_id == "a"}
    assert gaps[10] is None and gaps[11] == 0 and gaps[12] == 0
    assert gaps[13] == 4 * fx.DAY_US + 3 * 3_600_000_000 + 250_000


@pytest.mark.parametrize(
    "text,expected",
    [(None, 10), ("", 10), ("5", 5), (" 7 ", 7), ("100", 100), ("0", None), ("101", None), ("-1", None),
     ("2.5", None), ("abc", None), ("99999999999999999999", None), ("007", 7)],
)
def test_request_length(spark, text, expected):
    df = spark.createDataFrame([(text,)], "n string")
    assert df.select(parse_request_n(df["n"]).alias("v")).first().v == expected


def test_stream_session_keeps_settings_and_leaves_the_caller_alone(spark):
    from orderlens.streaming.sources import stream_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    session = stream_session(spark, 3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert session.sparkContext is spark.sparkContext


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_centers_rest_before_they_are_checked(spark, monkeypatch):
    rounds = []
    refill = clustering._refill_empty
    monkeypatch.setattr(clustering, "_refill_empty", lambda *args: rounds.append(1) or refill(*args))
    spread = spark.range(20_000).select("id", F.array(*[F.rand(i) for i in range(8)]).alias("features"))
    clusters = clustering.kmeans_fixed_point(spread, 6, 8)
    assert len(rounds) <= 3
    assert clusters.select("cluster").distinct().count() == 6


def test_repeat_buyers_are_found_without_sets_of_bills(spark):
    rates = items.repeat_purchase_rate(fx.normalized(spark))
    assert "distinct" not in rates._jdf.queryExecution().optimizedPlan().toString()
    assert {r.menu_id: (r.buyers, r.repeat_buyers) for r in rates.collect()} == {1: (5, 1), 2: (1, 0), 3: (1, 0)}
