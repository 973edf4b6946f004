"""Finding and reading the rows of SpreadsheetML text that many tasks share.

A task gets a block of a file and cannot know whether it starts inside a
comment, a CDATA section, a table or a row. So blocks are scanned twice: first
from every possible start, which tells how each block passes its state on, and
then from the start that follows from the blocks before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from xml.parsers import expat

TEXT, COMMENT, CDATA = range(3)
OUTSIDE, TABLE, ROW = range(3)
#: All states in which a block can start: what kind of text it is in, and where.
STATES = list(product((TEXT, COMMENT, CDATA), (OUTSIDE, TABLE, ROW)))
_ENDS = {COMMENT: "-->", CDATA: "]]>"}
_PREFIX = r"(?:[\w.\-]+:)?"
_TOKEN = re.compile(
    rf"<!--|<!\[CDATA\[|<{_PREFIX}(Worksheet|Table|Row)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>|</{_PREFIX}(Table|Row)\s*>"
)


class Scanner:
    """Follows text piece by piece and cuts out the rows of its tables.

    ``head`` is the rest of a row that was open at the start, ``tail`` the beginning of one that is open at the end.
    Rows outside a table, such as page breaks have, are not rows of the sheet.
    """

    def __init__(self, kind: int = TEXT, place: int = OUTSIDE):
        self.kind, self.place = kind, place
        self.sheets = self.rows = 0
        self.head: str | None = None
        self._open: list[str] = []
        self._entered = place == ROW

    def feed(self, text: str) -> Iterator[tuple[int, int, str]]:
        """The rows that end in this piece: sheets and rows that started before and with it, and the row's text."""
        at = start = 0
        while True:
            if self.kind != TEXT:
                end = text.find(_ENDS[self.kind], at)
                if end < 0:
                    break
                at, self.kind = end + 3, TEXT
            token = _TOKEN.search(text, at)
            if not token:
                break
            at, (opened, closed), empty = token.end(), token.groups(), token[0].endswith("/>")
            if token[0] == "<!--":
                self.kind = COMMENT
            elif token[0] == "<![CDATA[":
                self.kind = CDATA
            elif self.place == OUTSIDE:
                self.sheets += opened == "Worksheet"
                self.place = TABLE if opened == "Table" and not empty else OUTSIDE
            elif self.place == TABLE and opened == "Row":
                self.rows += 1
                if empty:
                    yield self.sheets, self.rows, token[0]
                else:
                    self.place, start = ROW, token.start()
            elif self.place == TABLE and closed == "Table":
                self.place = OUTSIDE
            elif self.place == ROW and closed == "Row":
                whole = "".join([*self._open, text[start:at]])
                self._open, self.place = [], TABLE
                if self._entered:
                    self.head, self._entered = whole, False
                else:
                    yield self.sheets, self.rows, whole
        if self.place == ROW:
            self._open.append(text[start:])

    def finish(self) -> str | None:
        """The tail, if there is one. A row that fills the whole block is all head."""
        if self.place != ROW:
            return None
        left = "".join(self._open)
        if self._entered:
            self.head = left
            return None
        return left


class Summary:
    """What a block does from each possible start. Starts that have come to the same state are followed once."""

    def __init__(self):
        self.scanners = {state: Scanner(*state) for state in STATES}
        self._leaders: dict[tuple[int, int], tuple[tuple[int, int], int, int]] = {}

    def feed(self, text: str) -> None:
        met: dict[tuple[int, int], tuple[int, int]] = {}
        for start, own in self.scanners.items():
            if start in self._leaders:
                continue
            for _ in own.feed(text):
                pass
            if own.place == ROW:
                continue
            leader = met.setdefault((own.kind, own.place), start)
            if leader != start:
                first = self.scanners[leader]
                self._leaders[start] = (leader, own.sheets - first.sheets, own.rows - first.rows)

    def results(self) -> Iterator[tuple[int, int, int, int, str | None, str | None]]:
        """For each state: its number, the number of the state at the end, sheets, rows, head and tail."""
        tails = {start: own.finish() for start, own in self.scanners.items() if start not in self._leaders}
        for start, own in self.scanners.items():
            last, sheets, rows = start, 0, 0
            while last in self._leaders:
                last, more_sheets, more_rows = self._leaders[last]
                sheets, rows = sheets + more_sheets, rows + more_rows
            end = self.scanners[last]
            yield STATES.index(start), STATES.index((end.kind, end.place)), end.sheets + sheets, end.rows + rows, own.head, tails[last]


def cells_of(row: str) -> list[dict]:
    """A row's cells: the column given, the text (None without any) and the declared type. Prefixes do not matter."""
    cells: list[dict] = []
    path: list[str] = []

    def start(name: str, attributes: dict[str, str]) -> None:
        path.append(name.rpartition(":")[2])
        own = {key.rpartition(":")[2]: value for key, value in attributes.items()}
        if path[1:] == ["Cell"]:
            cells.append({"ss_index": int(own["Index"]) if "Index" in own else None, "value": None, "value_type": None})
        elif path[1:] == ["Cell", "Data"]:
            cells[-1]["value_type"] = own.get("Type")

    def text(data: str) -> None:
        if path[1:3] == ["Cell", "Data"]:
            cells[-1]["value"] = (cells[-1]["value"] or "") + data

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, lambda name: path.pop(), text
    parser.Parse(row, True)
    return cells
