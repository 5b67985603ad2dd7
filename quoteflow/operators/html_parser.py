"""Quote-table reader for one HTML page, run on executors by ``html_tables``.

Only the standard library's tokenizer (``html.parser``) is used: it keeps
``<script>`` content as text, reports comments separately and decodes entities.
On top of it this module finds the first ``<table>`` with a given id, keeps its
exact source text, and lays its rows out on a grid with row and column spans
expanded. Omitted ``</td>``, ``</th>`` and ``</tr>`` tags are closed implicitly.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# A row span ends with the section. A column span beyond this size is cut to it: such a
# table is rejected for its width either way, and must not fill the memory first.
MAX_COLUMNS = 100_000

# Rows are handed on once their texts, headers included, have so many characters.
BATCH_CHARACTERS = 4_000_000


class _Stop(Exception):
    """Raised once the quote table has been read, to skip the rest of the page."""


def _span(value: str | None, most: int | None = None) -> int:
    if value is None:
        return 1
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return max(n, 1) if most is None else min(max(n, 1), most)


class _TableReader(HTMLParser):
    def __init__(self, source: str, table_id: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.table_id = table_id
        self.line_starts = [0] + [m.end() for m in re.finditer("\n", source)]
        self.start = None  # offset of the table's '<'
        self.end = None  # offset after its '</table>'
        self.depth = 0  # table nesting depth inside the quote table
        self.section = "body"
        self.rows = []  # (section, [(kind, text, colspan, rowspan)])
        self.row = None
        self.cell = None

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            kind, parts, colspan, rowspan = self.cell
            self.row.append((kind, " ".join("".join(parts).split()), colspan, rowspan))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append((self.section, self.row))
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.start is None:
            if tag == "table" and any(k == "id" and v == self.table_id for k, v in attrs):
                self.start = self._offset()
                self.depth = 1
            return
        if tag == "table":
            self.depth += 1
            return
        if self.depth > 1:
            if tag == "br" and self.cell is not None:
                self.cell[1].append(" ")
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = {"thead": "head", "tbody": "body", "tfoot": "foot"}[tag]
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            a = dict(attrs)
            self.cell = (tag, [], _span(a.get("colspan"), MAX_COLUMNS), _span(a.get("rowspan")))
        elif tag == "br" and self.cell is not None:
            self.cell[1].append(" ")

    def handle_endtag(self, tag):
        if self.start is None:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                close = self.source.find(">", self._offset())
                self.end = len(self.source) if close < 0 else close + 1
                raise _Stop
            return
        if self.depth > 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = "body"

    def handle_data(self, data):
        if self.start is not None and self.cell is not None and self.cdata_elem is None:
            self.cell[1].append(data)


def _grid(rows: list) -> list:
    """Lay rows of (kind, text, colspan, rowspan) on a grid, copying spanning cells into every slot."""
    out = [dict() for _ in rows]
    for r, row in enumerate(rows):
        col = 0
        for _kind, text, colspan, rowspan in row:
            while col in out[r]:
                col += 1
            for dr in range(min(rowspan, len(rows) - r)):
                for dc in range(colspan):
                    out[r + dr].setdefault(col + dc, text)
            col += colspan
    return [[slots.get(i) for i in range(max(slots) + 1)] if slots else [] for slots in out]


def read_quote_table(html: str | None, table_id: str):
    """Return (found, table_html, header_levels, body_rows) for one page.

    Header rows are the ``<thead>`` rows, else the leading rows made only of
    ``<th>``; ``<tfoot>`` rows come after the body. Every level and row is padded
    with None to the widest expanded row.
    """
    if html is None:
        return False, None, [], []
    if table_id not in html and "&" not in html:
        return False, None, [], []
    reader = _TableReader(html, table_id)
    try:
        reader.feed(html)
        reader.close()
    except _Stop:
        pass
    if reader.start is None:
        return False, None, [], []
    if reader.end is None:
        reader._close_row()
        reader.end = len(html)
    table_html = html[reader.start : reader.end]
    head = [cells for sec, cells in reader.rows if sec == "head"]
    body = [cells for sec, cells in reader.rows if sec == "body"]
    foot = [cells for sec, cells in reader.rows if sec == "foot"]
    if not head:
        n = 0
        while n < len(body) and body[n] and all(kind == "th" for kind, *_ in body[n]):
            n += 1
        head, body = body[:n], body[n:]
    head_grid, body_grid, foot_grid = _grid(head), _grid(body), _grid(foot)
    all_rows = head_grid + body_grid + foot_grid
    width = max((len(r) for r in all_rows), default=0)

    def pad(r: list) -> list:
        return r + [None] * (width - len(r))

    return True, table_html, [pad(r) for r in head_grid], [pad(r) for r in body_grid + foot_grid]


COMPUTED_FIELDS = [
    ("has_html", "bool"),
    ("found", "bool"),
    ("table_html", "string"),
    ("n_rows", "int32"),
    ("width", "int32"),
    ("row_idx", "int32"),
    ("header", "list<list<string>>"),
    ("cells", "list<string>"),
]


def read_page_batches(batches, table_id: str, keep: list, markup: bool = False, body_rows: bool = True):
    """``mapInArrow`` body over (``keep`` columns..., ``html``).

    Emits one status row per page (``row_idx`` NULL, with the page's header and
    table width) and, with ``body_rows``, one row per body row. The ``keep`` columns are carried over
    from the page unchanged; ``table_html`` is filled only with ``markup``. Pages are
    taken one by one and rows handed on in batches of limited size, so that memory
    does not grow with the pages in a batch.
    """
    import pyarrow as pa

    types = {
        "bool": pa.bool_(),
        "string": pa.string(),
        "int32": pa.int32(),
        "list<list<string>>": pa.list_(pa.list_(pa.string())),
        "list<string>": pa.list_(pa.string()),
    }
    names = [n for n, _ in COMPUTED_FIELDS]

    def rows(batch):
        for i, html in enumerate(batch.column("html")):
            html = html.as_py()
            found, table_html, header, body = read_quote_table(html, table_id)
            width = len(body[0]) if body else (len(header[0]) if header else 0)
            head = sum(len(text or "") + 4 for level in header for text in level)
            markup_html = table_html if markup else None
            yield head + len(markup_html or ""), i, (html is not None, found, markup_html, len(body), width if found else None, None, header if found else None, None)
            for r, cells in enumerate(body if body_rows else []):
                yield head + sum(len(text or "") + 4 for text in cells), i, (True, True, None, None, len(cells), r, header, cells)

    def table(batch, take, out):
        index = pa.array(take, type=pa.int64())
        arrays = [batch.column(c).take(index) for c in keep]
        columns = zip(*out) if out else [()] * len(names)
        arrays += [pa.array(values, type=types[t]) for values, (_, t) in zip(columns, COMPUTED_FIELDS)]
        return pa.RecordBatch.from_arrays(arrays, names=[*keep, *names])

    for batch in batches:
        take, out, size = [], [], 0
        for characters, i, row in rows(batch):
            take.append(i)
            out.append(row)
            size += characters
            if size >= BATCH_CHARACTERS:
                yield table(batch, take, out)
                take, out, size = [], [], 0
        yield table(batch, take, out)
