"""Sparse spreadsheet cells expanded and named by the header row."""

import os

from tarmac.sources.spreadsheet import CELL_TYPE, expand_cells, promote_header, read_spreadsheet_xml


def walk(cells):
    out, p = [], 1
    for index, value in cells:
        if index is not None and index > p:
            out.extend([None] * (index - p))
            p = index
        out.append(value)
        p += 1
    return out


ROWS = [
    [(None, "a"), (None, "b"), (None, "c")],
    [(None, "a"), (3, "c")],
    [(2, "b"), (5, "e")],
    [(4, "d"), (2, "b"), (None, "c")],
    [(None, None), (None, " x ")],
    [],
]


def test_expand_matches_walk(spark):
    data = [
        ("f", 1, i, [(ix, v, "String") for ix, v in cells]) for i, cells in enumerate(ROWS)
    ]
    df = spark.createDataFrame(data, f"source_file string, sheet_no int, row_no long, cells {CELL_TYPE.simpleString()}")
    got = {r.row_no: r["values"] for r in expand_cells(df).collect()}
    assert got == {i: walk(cells) for i, cells in enumerate(ROWS)}


def test_header_names_columns_per_file(spark):
    fields = ["x", "y", "z"]
    data = [
        ("f1", 1, 0, ["x", "y", "z"]),
        ("f1", 1, 1, ["1", "2", "3"]),
        ("f1", 1, 2, ["1", "2"]),
        ("f2", 1, 0, ["z", "x", "y"]),
        ("f2", 1, 1, ["3", "1", None]),
        ("f2", 2, 2, ["3", "1", "2", "4"]),
    ]
    df = spark.createDataFrame(data, "source_file string, sheet_no int, row_no long, values array<string>")
    got = sorted(tuple(r) for r in promote_header(df.drop("sheet_no"), fields).collect())
    assert got == [("f1", 1, "1", "2", "3"), ("f2", 1, "1", None, "3")]


# A made-up SpreadsheetML 2003 workbook: two sheets, a sparse row, an empty cell.
WORKBOOK = """<?xml version="1.0"?>
<Workbook xmlns="urn:schemas-microsoft-com:office:spreadsheet"
 xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet">
 <Worksheet ss:Name="one">
  <Table>
   <Row><Cell><Data ss:Type="String">x</Data></Cell><Cell><Data ss:Type="String">y</Data></Cell></Row>
   <Row><Cell><Data ss:Type="String"> a </Data></Cell><Cell ss:Index="3"><Data ss:Type="Number">3</Data></Cell></Row>
  </Table>
 </Worksheet>
 <Worksheet ss:Name="two">
  <Table>
   <Row><Cell/><Cell><Data ss:Type="String">b</Data></Cell></Row>
  </Table>
 </Worksheet>
</Workbook>
"""


def test_read_spreadsheet_xml(spark, scratch):
    path = os.path.join(scratch, "book.xml")
    with open(path, "w") as fh:
        fh.write(WORKBOOK)
    rows = read_spreadsheet_xml(spark, path)
    got = {r.row_no: (r.sheet_no, r["values"]) for r in expand_cells(rows).collect()}
    assert got == {0: (1, ["x", "y"]), 1: (1, [" a ", None, "3"]), 2: (2, [None, "b"])}


def test_many_tasks_read_one_file(spark, scratch):
    # made-up sheets: empty rows, an empty sheet, entities and rows of many lengths
    expected, sheets, n = {}, [], 0
    for sheet in range(1, 5):
        rows = []
        for k in range(0 if sheet == 2 else 400):
            if k % 50 == 7:
                rows.append("<Row/>")
                expected[n] = (sheet, [])
            else:
                value = f"é & {n} " + "x" * (n % 90)
                rows.append(f'<Row ss:Height="15">\n<Cell ss:Index="2"><Data ss:Type="String">{value.replace("&", "&amp;")}</Data></Cell>\n</Row>')
                expected[n] = (sheet, [None, value])
            n += 1
        sheets.append(f'<Worksheet ss:Name="s{sheet}"><Table>{"".join(rows)}</Table></Worksheet>')
    path = os.path.join(scratch, "large.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(WORKBOOK.split(" <Worksheet")[0] + "".join(sheets) + "</Workbook>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.option("lineSep", "Row>").text(path).rdd.getNumPartitions() > 5
        rows = expand_cells(read_spreadsheet_xml(spark, path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(expected)
    assert {r.row_no: (r.sheet_no, r["values"]) for r in rows} == expected


#: Made-up markup: prefixed elements, comments and CDATA sections that hold row tags, a cell's comment, a page break's row.
TRICKY = """<?xml version="1.0"?><ss:Workbook xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet" xmlns:x="urn:schemas-microsoft-com:office:excel">
<ss:Worksheet ss:Name="a > b"><!-- <ss:Table><ss:Row> --><ss:Table>
{rows}</ss:Table><x:PageBreaks><x:RowBreaks><x:RowBreak><x:Row>5</x:Row></x:RowBreak></x:RowBreaks></x:PageBreaks></ss:Worksheet>
<Worksheet><Table><Row
 a="/>"><Cell><Data>last</Data></Cell></Row ></Table></Worksheet></ss:Workbook>"""


def test_markup_across_every_border(spark, scratch):
    rows, expected = [], {}
    for k in range(40):
        note = "<!-- no </ss:Row> here -->" if k % 3 == 0 else ""
        rows.append(
            f'<ss:Row>{note}<ss:Cell ss:Index="2"><ss:Data ss:Type="String"><![CDATA[</ss:Row><Row>{k}]]> &lt;{note}é\n&#13;</ss:Data>'
            f"<ss:Comment><ss:Data>not a value</ss:Data></ss:Comment></ss:Cell><ss:Cell><ss:Data/></ss:Cell></ss:Row>\n"
        )
        expected[k] = (1, [None, f"</ss:Row><Row>{k} <é\n\r", None])
    expected[40] = (2, ["last"])
    path = os.path.join(scratch, "tricky.xml")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(TRICKY.format(rows="".join(rows)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (61, 500, 100000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            found = expand_cells(read_spreadsheet_xml(spark, path)).collect()
            assert len(found) == len(expected)
            assert {r.row_no: (r.sheet_no, r["values"]) for r in found} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
