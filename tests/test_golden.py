"""Golden values on the 11-line fixture, worked out by hand from the rules."""

import pytest

from orderlens.plans import cadence, profiling
from tests import fixtures as fx

WEEK = 7 * fx.DAY_US


@pytest.fixture(scope="module")
def t(spark):
    return fx.normalized(spark)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_duplicate_rate(spark):
    row = profiling.duplicate_rate(fx.golden_lines(spark)).first()
    assert (row.n_rows, row.n_repeats) == (11, 1)
    assert row.duplicate_pct == pytest.approx(100 / 11)


def test_users_keep_first_line_and_listed_tiers(t):
    users = by(t.users, "user_id")
    assert len(users) == 5
    assert users["u1"].user_tier_level == "Gold"
    assert users["u5"].user_tier_level is None and users["u5"].tier_rank is None
    assert [users[u].tenure_us // WEEK for u in ["u1", "u2", "u3", "u4", "u5"]] == [12, 8, 4, 2, 12]


def test_items_excluded_recoded_and_cleaned(t):
    items = by(t.items, "menu_id")
    assert sorted(items) == [1, 2, 3]
    assert (items[1].menu_name, items[1].menu_category_detail) == ("chefs rice", "MAIN")
    assert (items[2].menu_name, items[2].menu_category_detail) == (" iced tea", "TEA & COFFEE")
    assert (items[3].menu_name, items[3].menu_category_detail) == ("rose", None)


def test_sales_calendar_hour_and_mall(t):
    sales = by(t.sales, "sales_id")
    assert len(sales) == 8
    s1 = sales[1]
    assert (s1.trx_hour, s1.trx_dayofweek) == (7, 2)
    assert s1.trx_utc.hour == 0 and s1.trx_utc.day == 1
    assert sales[2].mall == "North"


def test_user_cadence_with_cohort_fill(t):
    cad = by(cadence.user_cadence(t), "user_id")
    assert sorted(cad) == ["u1", "u2", "u3", "u4"]
    assert cad["u1"].avg_interval_us == 10 * fx.DAY_US
    assert cad["u2"].avg_interval_us == 6 * fx.DAY_US
    assert cad["u3"].own_interval_us is None and cad["u3"].avg_interval_us == 8 * fx.DAY_US
    assert cad["u4"].avg_interval_us is None


def test_item_activity_with_brand_fill(t):
    act = by(cadence.item_activity(t), "menu_id")
    assert (act[1].last_sold_us, act[1].avg_sales_interval_us) == (1 * fx.DAY_US, 6 * fx.DAY_US)
    assert (act[2].last_sold_us, act[2].avg_sales_interval_us) == (11 * fx.DAY_US, 6 * fx.DAY_US)
    assert (act[3].last_sold_us, act[3].avg_sales_interval_us) == (6 * fx.DAY_US, None)


def test_column_summary_counts_values(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "a int, b string")
    assert sorted(map(tuple, profiling.column_summary(df).collect())) == [("a", "int", 2, 2), ("b", "string", 2, 1)]


def test_clock_is_midnight_after_the_last_sale(t):
    row = profiling.infer_as_of(t).first()
    assert str(row.latest_date)[:10] == "2023-03-31"
    assert str(row.as_of)[:19] == "2023-04-01 00:00:00"


def test_label_vocabularies(t):
    found = {(r.column_name, r.value): r.n_rows for r in profiling.label_vocabularies(t).collect()}
    assert {v: n for (c, v), n in found.items() if c == "brand"} == {"A": 2, "B": 1}
    assert {v: n for (c, v), n in found.items() if c == "menu_category_detail"} == {"MAIN": 1, "TEA & COFFEE": 1}
    assert {v: n for (c, v), n in found.items() if c == "mall"} == {"North": 6, "South": 2}
    assert {v: n for (c, v), n in found.items() if c == "user_tier_level"} == {"Gold": 3, "Basic": 1}
