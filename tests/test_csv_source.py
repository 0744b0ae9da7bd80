"""Reading order lines from CSV: exact text, and positions that no cut of the files or blocks changes."""

import csv
import random

import pytest

from orderlens.plans.ingest import ingest_csv_export
from orderlens.sources.csv_records import BrokenCsvError, MissingColumnsError, read_csv_records
from orderlens.sources.order_lines import ORDER_LINE_COLUMNS, read_order_lines_csv


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of a few hundred bytes, so that fields and records span blocks."""
    held = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in held}
    for name, value in held.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path, rows, header, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])


def odd_rows(n, seed=1):
    """Invented fields with quotes, line breaks, commas, backslashes, tabs, accents and outer spaces."""
    rng = random.Random(seed)
    parts = ['"', "\n", "\r\n", "\r", ",", "\\", "\t", " ", "é", "a", "b", "#", "\n\n", "'", "\U0001f600"]
    field = lambda: "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 2, 5, 30])))
    return [[field(), str(i), field()] for i in range(n)]


def records(spark, path, columns=("x", "n", "y")):
    rows = read_csv_records(spark, str(path), columns).collect()
    return [tuple(r[c] for c in ["position", *columns]) for r in sorted(rows)]


def test_same_records_however_the_export_is_cut(spark, tmp_path, small_blocks):
    rows = odd_rows(300)
    want = [(i + 1, *(v or None for v in row)) for i, row in enumerate(rows)]
    for cuts in ([], [1], [7, 7, 150, 299]):
        folder = tmp_path / f"cut{len(cuts)}"
        folder.mkdir()
        for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
            write(folder / f"part {k}.csv", rows[a:b], ["x", "n", "y"], "\r\n" if k % 2 else "\n")
        assert records(spark, folder) == want


def test_columns_are_found_by_name_in_each_file(spark, tmp_path):
    write(tmp_path / "1.csv", [["a", "1", "b"]], ["x", "n", "y"])
    write(tmp_path / "2.csv", [["2", "c", "more", "d\ne"]], ["n", "y", "other", "x"])
    write(tmp_path / "3.csv", [], ["x", "n", "y"])
    write(tmp_path / "4.csv", [["f", "4", ""]], ["﻿x", "n", "y"])
    (tmp_path / "5.csv").write_text("")
    assert records(spark, tmp_path) == [(1, "a", "1", "b"), (2, "d\ne", "2", "c"), (3, "f", "4", None)]
    with pytest.raises(MissingColumnsError, match="z"):
        read_csv_records(spark, str(tmp_path), ["x", "z"])


def test_blank_lines_count_only_inside_quotes_and_open_quotes_fail(spark, tmp_path):
    (tmp_path / "1.csv").write_text('x,n,y\n\na,1,"b\n\nc"\n\r\nd,2,\n')
    assert records(spark, tmp_path) == [(1, "a", "1", "b\n\nc"), (2, "d", "2", None)]
    (tmp_path / "2.csv").write_text('x,n,y\na,1,"b\n')
    with pytest.raises(BrokenCsvError, match="2.csv"):
        read_csv_records(spark, str(tmp_path), ["x"])


def test_csv_with_doubled_quotes(spark, tmp_path):
    header = ",".join(ORDER_LINE_COLUMNS)
    # An invented line whose name holds doubled quotes and a comma.
    row = ('1,10,u1,2023-01-07,Gold,F,5,Resto,A,FOOD,MAINS," ""Chef\'s"" Rice, large ",2023-03-01,'
           '2023-03-01 07:00:00+07:00,"Cafe, North",D1,C1,T,2,2023-03-01 01:00:00')
    path = tmp_path / "lines.csv"
    path.write_text(header + "\n" + row + "\n")
    df = read_order_lines_csv(spark, str(path))
    r = df.first()
    assert r.menu_name == ' "Chef\'s" Rice, large '
    assert r.outlet == "Cafe, North"
    assert (r.sales_id, r.menu_id, r.quantity) == (10, 5, 2)
    assert dict(df.dtypes)["quantity"] == "bigint"


def test_csv_without_positions_keeps_file_order(spark, tmp_path):
    columns = [c for c in ORDER_LINE_COLUMNS if c not in ("row_order", "ingested_at")]
    for part in range(2):
        lines = [",".join(str(part * 5000 + i) if c == "sales_id" else "" for c in columns) for i in range(5000)]
        (tmp_path / f"part-{part}.csv").write_text("\n".join([",".join(columns), *lines]) + "\n")
    block_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_order_lines_csv(spark, str(tmp_path)).select("row_order", "sales_id", "ingested_at").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    assert [(r.row_order, r.sales_id) for r in sorted(rows)] == [(i + 1, i) for i in range(10_000)]
    assert all(r.ingested_at for r in rows)


def test_lines_without_ids_are_set_aside_but_keep_their_numbers(spark, tmp_path):
    columns = [c for c in ORDER_LINE_COLUMNS if c not in ("row_order", "ingested_at")]
    ids = [("u1", 1, 1), ("", 2, 2), ("u2", "", 3), ("u3", 4, ""), ("u1", 1, 1)]
    rows = [[{"user_id": u, "menu_id": m, "sales_id": s}.get(c, "") for c in columns] for u, m, s in ids]
    (tmp_path / "export").mkdir()
    write(tmp_path / "export" / "1.csv", rows, columns)
    kept = ingest_csv_export(spark, *(str(tmp_path / name) for name in ("export", "kept", "aside")))
    assert [(r.row_order, r.user_id) for r in sorted(kept.collect())] == [(1, "u1"), (5, "u1")]
    aside = {(r.row_order, r.reason) for r in spark.read.parquet(str(tmp_path / "aside")).collect()}
    assert aside == {(2, "user_id"), (3, "menu_id"), (4, "sales_id")}
