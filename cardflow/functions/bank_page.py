"""Body rows of the tables of a web page, as browsers that repair careless HTML would see them."""

from __future__ import annotations

from html.parser import HTMLParser


class _Table:
    """An open table: whether its rows are wanted, and its open section, row and cell."""

    def __init__(self, wanted: bool) -> None:
        self.wanted, self.in_body = wanted, False
        self.row: list[list[str]] | None = None
        self.cell: list[str] | None = None


class _BodyRows(HTMLParser):
    """Collects each wanted row when it starts, so rows of a table inside a cell follow the row around them."""

    def __init__(self, css_class: str) -> None:
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.open: list[_Table] = []
        self.rows: list[list[list[str]]] = []
        self.text = ""

    def end_text(self) -> None:
        """Give the text since the last tag to every cell around it."""
        piece, self.text = self.text.strip(), ""
        for table in self.open:
            if table.cell is not None:
                table.cell.append(piece)

    def handle_data(self, data: str) -> None:
        self.text += data

    def handle_comment(self, data: str) -> None:
        self.end_text()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_text()
        if tag == "table":
            self.open.append(_Table(self.css_class in (dict(attrs).get("class") or "").split()))
        if not self.open:
            return
        table = self.open[-1]
        # End tags of cells, rows and sections may be left out: the next one ends them.
        if tag in ("td", "th", "tr", "tbody", "thead", "tfoot"):
            table.cell = None
        if tag in ("tbody", "thead", "tfoot"):
            table.row, table.in_body = None, tag == "tbody"
        elif tag == "tr":
            table.row = []
            if table.wanted and table.in_body:
                self.rows.append(table.row)
        elif tag == "td" and table.row is not None:
            table.cell = []
            table.row.append(table.cell)

    def handle_endtag(self, tag: str) -> None:
        self.end_text()
        if not self.open:
            return
        table = self.open[-1]
        if tag == "table":
            self.open.pop()
        elif tag in ("td", "th"):
            table.cell = None
        elif tag in ("tr", "tbody", "thead", "tfoot"):
            table.row = table.cell = None
            table.in_body &= tag == "tr"


def body_rows(page: str, css_class: str) -> list[list[str]]:
    """Rows of every ``tbody`` of the page's tables of a class, each as the texts of its ``td`` cells.

    A cell's text is the text between its tags, each piece stripped of white
    space and the pieces joined; a table inside the cell adds its text too.
    """
    parser = _BodyRows(css_class)
    parser.feed(page)
    parser.close()
    parser.end_text()
    return [["".join(cell) for cell in row] for row in parser.rows]
