"""SpreadsheetML 2003 booking sheets.

A sheet row is a list of sparse cells: a cell may name its 1-based column
(``ss:Index``), skipping the columns between. :func:`expand_cells` turns a
row's cells into a dense list of values, :func:`promote_header` names the
columns from each file's header row, and :func:`read_spreadsheet_xml` reads
the XML files themselves, many tasks sharing a large one.

Rows carry ``source_file`` and ``row_no`` (position across all sheets of the
file), so document order survives the distributed read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tarmac.operators.joins import join_dimension
from tarmac.session import checkpoint_dir
from tarmac.sources import sheet_xml

SPREADSHEET_NS = "urn:schemas-microsoft-com:office:spreadsheet"

#: Cells as stored in a sheet row: the optional 1-based column, the decoded
#: text (NULL without data) and the declared cell type.
CELL_TYPE = ArrayType(
    StructType(
        [
            StructField("ss_index", IntegerType()),
            StructField("value", StringType()),
            StructField("value_type", StringType()),
        ]
    )
)


def expanded_values(cells: Column | str) -> Column:
    """Dense values of a row's cells, walking them in order with a position p from 1.

    A cell whose index lies beyond p first adds NULLs up to it; every cell
    then adds its value and advances p. A backward index just appends, and
    nothing pads after the last cell. An empty cell list gives an empty list.
    """
    cells = F.col(cells) if isinstance(cells, str) else cells
    start = F.struct(F.lit(1).alias("p"), F.array().cast("array<string>").alias("v"))

    def step(acc, cell):
        gap = F.greatest(F.lit(0), F.coalesce(cell["ss_index"], acc["p"]) - acc["p"])
        padded = F.concat(acc["v"], F.array_repeat(F.lit(None).cast("string"), gap))
        return F.struct(
            (acc["p"] + gap + 1).alias("p"),
            F.concat(padded, F.array(cell["value"])).alias("v"),
        )

    return F.aggregate(F.coalesce(cells, F.array().cast(CELL_TYPE)), start, step, lambda acc: acc["v"])


def expand_cells(rows: DataFrame) -> DataFrame:
    """source_file, row_no, sheet_no and the dense ``values`` of every row."""
    return rows.select("source_file", "row_no", "sheet_no", expanded_values("cells").alias("values"))


def promote_header(
    expanded: DataFrame, fields: Sequence[str], width: int | None = None, header_row: int = 0
) -> DataFrame:
    """Name columns from each file's header row and keep data rows of exactly ``width`` values.

    Each output column takes the value at the position its name has in that
    file's header, so files with different column orders line up. Rows of any
    other length are dropped. Values stay text.

    The headers (one row per file) are joined back on source_file, broadcast
    when their count allows; otherwise adaptive execution splits a file with
    many rows, since the header side has one row per key.
    """
    width = len(fields) if width is None else width
    headers = expanded.filter(F.col("row_no") == header_row).select(
        "source_file", F.col("values").alias("__header")
    )
    data = expanded.filter((F.col("row_no") != header_row) & (F.size("values") == width))
    joined = join_dimension(data, headers, "source_file", "inner")

    def value_of(field: str) -> Column:
        pos = F.array_position(F.col("__header"), field)
        return F.when(pos > 0, F.element_at(F.col("values"), pos.cast("int")))

    return joined.select("source_file", "row_no", *[value_of(f).alias(f) for f in fields])


#: Where the text is cut into pieces for Spark's reader: every row's end tag can end here, few other things do.
_CUT = "Row>"
_SHEET_ROW = "source_file string, sheet_no int, row_no long, cells array<struct<ss_index:int,value:string,value_type:string>>"
_CELLS = pa.list_(pa.struct([("ss_index", pa.int32()), ("value", pa.string()), ("value_type", pa.string())]))
_SUMMARY = "source_file string, block long, start int, end int, sheets long, rows long, head string, tail string"
_SUMMARY_TYPES = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string()]
_BATCH_ROWS = 5000


def _blocks(batches) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The pieces of each block of a file that a task reads, in order."""
    pieces = (row for batch in batches for row in zip(*[batch.column(k).to_pylist() for k in range(3)]))
    for block, own in groupby(pieces, key=itemgetter(0, 1)):
        yield block, (text + _CUT for *_, text in own)


def _summarised(batches):
    for block, pieces in _blocks(batches):
        summary = sheet_xml.Summary()
        for piece in pieces:
            summary.feed(piece)
        columns = zip(*[(*block, *result) for result in summary.results()])
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _SUMMARY_TYPES)], [c.split()[0] for c in _SUMMARY.split(", ")])


def _sheet_rows(found: Iterator[tuple[str, int, int, str]]) -> Iterator[pa.RecordBatch]:
    """Sheet rows from file, sheet, row and the row's text."""
    while own := list(islice(found, _BATCH_ROWS)):
        files, sheets, numbers, texts = zip(*own)
        columns = [pa.array(files, pa.string()), pa.array(sheets, pa.int32()), pa.array(numbers, pa.int64()), pa.array(map(sheet_xml.cells_of, texts), _CELLS)]
        yield pa.RecordBatch.from_arrays(columns, ["source_file", "sheet_no", "row_no", "cells"])


def _whole_rows(starts):
    """The rows that lie in one block."""

    def found(batches):
        for (file, block), pieces in _blocks(batches):
            state, sheets_before, rows_before = starts.value[file, block]
            scanner = sheet_xml.Scanner(*sheet_xml.STATES[state])
            for piece in pieces:
                for sheets, rows, text in scanner.feed(piece):
                    yield file, sheets_before + sheets, rows_before + rows - 1, text

    return lambda batches: _sheet_rows(found(batches))


def _joined_rows(batches):
    return _sheet_rows(tuple(r.values()) for batch in batches for r in batch.to_pylist())


def read_spreadsheet_xml(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read SpreadsheetML files into sheet rows: source_file, sheet_no, row_no, cells.

    Many tasks share a large file. What each block of it does to the state of
    the text (a few numbers for each block) is brought together first; then
    every task reads its rows, and rows that cross a border are joined.
    Prefixes, comments and CDATA sections may stand anywhere. Files are UTF-8.
    ``name`` is the column that names a file when the folder is partitioned by
    it; without it the file's path does.
    """
    checkpoint_dir(spark)
    source = F.col(name) if name else F.col("_metadata.file_path")
    pieces = spark.read.option("lineSep", _CUT).text(path).select(
        source.cast("string").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    summary = pieces.mapInArrow(_summarised, _SUMMARY).checkpoint()
    passes = {(r.source_file, r.block, r.start): r for r in summary.drop("head", "tail").collect()}
    starts, state = {}, (0, 0, 0)
    for file, block in sorted({key[:2] for key in passes}):
        state = state if block else (0, 0, 0)
        starts[file, block], own = state, passes[file, block, state[0]]
        state = (own.end, state[1] + own.sheets, state[2] + own.rows)
    whole = pieces.mapInArrow(_whole_rows(spark.sparkContext.broadcast(starts)), _SHEET_ROW)

    chosen = spark.createDataFrame([(*key, *value) for key, value in starts.items()], "source_file string, block long, start int, _sheets long, _rows long")
    parts = F.array(
        F.struct(F.col("_sheets").alias("sheet_no"), F.col("_rows").alias("row"), F.col("head").alias("text")),
        F.struct((F.col("_sheets") + F.col("sheets")).alias("sheet_no"), (F.col("_rows") + F.col("rows")).alias("row"), F.col("tail").alias("text")),
    )
    cut = join_dimension(summary, chosen, ["source_file", "block", "start"]).select("source_file", "block", F.inline(parts)).where("text is not null")
    texts = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "text"))), lambda x: x["text"]), "")
    joined = cut.groupBy("source_file", "sheet_no", (F.col("row") - 1).alias("row_no")).agg(texts.alias("text"))
    return whole.unionByName(joined.mapInArrow(_joined_rows, _SHEET_ROW))


def import_bookings(spark: SparkSession, path: str, fields: Sequence[str], name: str | None = None) -> DataFrame:
    """The data rows of booking sheets as named text columns; see ``promote_header`` for which rows count."""
    return promote_header(expand_cells(read_spreadsheet_xml(spark, path, name)), fields)
