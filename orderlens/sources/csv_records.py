"""Records of CSV files in their original order, numbered without gaps, however the files are cut.

Quoted fields may hold line breaks, so a block of a file cannot tell by itself where its records
begin. One pass reads the lines block by block and stores each with its place and the number of
records before it, once as if the block began outside quotes and once as if it began inside. The
totals of the blocks then settle how each begins and how many records precede it. Only records that
span several lines are put together by a shuffle.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import collect_small
from orderlens.sources.storage import fresh_folder

FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",  # keeps line breaks inside fields as they are
    "nullValue": "",
    "emptyValue": "",
}
MAX_HEADERS = 1_000
_LINE_SCHEMA = (
    "value string, path string, start long, modified timestamp, odd boolean, blank boolean, "
    "place long, inside boolean, records_outside long, records_inside long"
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that the declared schema requires."""


class BrokenCsvError(ValueError):
    """Raised when a file ends inside a quoted field."""


def _number_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's place in its block, and its state and earlier records if the block began outside quotes.

    ``records_inside`` counts the earlier records of a block that began inside quotes.
    """
    block, place, inside, ended = None, 0, 0, np.zeros(2, np.int64)
    for batch in batches:
        odd, blank, start = (batch[c].to_numpy(zero_copy_only=False) for c in ("odd", "blank", "start"))
        path = batch["path"].dictionary_encode()
        code = path.indices.to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(code) != 0) | (np.diff(start) != 0)) + 1
        columns = [[], [], [], []]
        for i, j in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if i == j:
                continue
            own = path.dictionary[code[i]].as_py(), start[i]
            if own != block:
                block, place, inside, ended = own, 0, 0, np.zeros(2, np.int64)
            after = (inside + np.cumsum(odd[i:j])) & 1
            ends = np.stack([after == 0, after == 1]) & ~blank[i:j]
            before = ended[:, None] + np.cumsum(ends, axis=1) - ends
            for column, values in zip(columns, (place + np.arange(j - i), after ^ odd[i:j] == 1, *before), strict=True):
                column.append(values)
            place, inside, ended = place + j - i, int(after[-1]), ended + ends.sum(axis=1)
        if batch.num_rows:
            added = [pa.array(np.concatenate(c)) for c in columns]
            names = [*batch.schema.names, "place", "inside", "records_outside", "records_inside"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)


def _store_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines with their places, stored so that later steps see the same blocks."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").alias("modified"),
        (quotes % 2 == 1).alias("odd"),
        F.col("value").isin("", "\r").alias("blank"),
    )
    stored = fresh_folder(spark, "csv_lines")
    lines.mapInArrow(_number_lines, _LINE_SCHEMA).write.parquet(stored)
    return spark.read.schema(_LINE_SCHEMA).parquet(stored)


def _blocks(lines: DataFrame) -> DataFrame:
    """Per block: whether it begins inside quotes, records of its file before it, and records of earlier files.

    The windows run over one row per block or file, as many as the scan's own list of blocks.
    """
    ends_outside = F.col("inside") == F.col("odd")
    blocks = lines.groupBy("path", "start").agg(
        (F.count_if("odd") % 2).alias("odd"),
        F.count_if(ends_outside & ~F.col("blank")).alias("if_outside"),
        F.count_if(~ends_outside & ~F.col("blank")).alias("if_inside"),
    )
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    began = blocks.withColumn("begins_inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1)
    sized = began.withColumn("records", F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(F.col("if_outside")))
    files = sized.groupBy("path").agg(F.sum("records").alias("in_file"), (F.sum("odd") % 2 == 1).alias("open"))
    unfinished = files.where("open").select("path").first()
    if unfinished:
        raise BrokenCsvError(f"a quoted field has no end in {unfinished[0]}")
    by_name = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum(F.col("in_file") - 1).over(by_name), F.lit(0)).alias("in_files_before"))
    before = F.coalesce(F.sum("records").over(earlier), F.lit(0))
    return sized.withColumn("before", before).join(offsets, "path").select(
        "path", "start", "begins_inside", "before", "in_files_before"
    )


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per record: its file, its number there (the header is 0), its place in the export and its text."""
    # One small row per file block; the scan's plan holds such a list already.
    placed = lines.join(F.broadcast(blocks), ["path", "start"])
    inside = F.col("begins_inside") != F.col("inside")
    number = F.col("before") + F.when(F.col("begins_inside"), F.col("records_inside")).otherwise(F.col("records_outside"))
    placed = placed.select(
        "path", "start", "place", "value", "modified", "in_files_before", number.alias("number"),
        inside.alias("goes_on"), (inside != F.col("odd")).alias("continued"), "blank",
    ).where("goes_on OR NOT blank")
    whole = placed.where("NOT goes_on AND NOT continued").select("path", "number", "in_files_before", "modified", "value")
    parts = F.array_sort(F.collect_list(F.struct("start", "place", "value")))
    joined = placed.where("goes_on OR continued").groupBy("path", "number", "in_files_before").agg(
        F.first("modified").alias("modified"), F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("value")
    )
    text = F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return whole.unionByName(joined).select(
        "path", "number", (F.col("in_files_before") + F.col("number")).alias("position"), "modified", text.alias("text")
    )


def read_csv_records(spark: SparkSession, path: str, required: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """All records of the CSV files under ``path`` as text columns, found by the names in each file's header.

    ``position`` counts records from 1 across the files in the order of their paths, headers left out;
    it is the same however the export is cut into files or blocks. ``modified`` is the file's time.
    Text comes back as written, line breaks, quotes and outer spaces included; an empty field is null.
    Blank lines between records are no records. A file without a required column is an error, and so
    is one that ends inside quotes. A column of ``optional`` is null where a file lacks it.
    """
    lines = _store_lines(spark, path)
    records = _records(lines, _blocks(lines))
    headers = collect_small(records.where("number = 0").select("text").distinct(), MAX_HEADERS, "CSV headers")
    parts = []
    for (header,) in headers:
        names = next(csv.reader([header.removeprefix("﻿")]))
        missing = [c for c in required if c not in names]
        if missing:
            raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")
        own = records
        if len(headers) > 1:
            files = records.where((F.col("number") == 0) & (F.col("text") == header)).select("path")
            own = records.join(F.broadcast(files), "path", "left_semi")
        # A last empty field keeps the parser from treating a closing NUL character as the end.
        schema = ", ".join(f"_{i} string" for i in range(len(names) + 1))
        # Headers are not parsed: casts of their names may run before the filter that leaves them out.
        fields = F.when(F.col("number") > 0, F.from_csv(F.concat("text", F.lit(",")), schema, FIELD_OPTIONS))
        parsed = own.where("number > 0").select("position", "modified", fields.alias("fields"))
        wanted = [
            F.nullif(F.col("fields")[f"_{names.index(c)}"], F.lit("")) if c in names else F.lit(None).cast("string")
            for c in [*required, *optional]
        ]
        parts.append(parsed.select("position", "modified", *(w.alias(c) for w, c in zip(wanted, [*required, *optional], strict=True))))
    if not parts:
        names = ", ".join(f"`{c}` string" for c in [*required, *optional])
        return spark.createDataFrame([], f"position long, modified timestamp, {names}")
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union
