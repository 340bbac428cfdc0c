"""Parse landed web pages into arrays of elements. All processing after HTML parsing runs natively in Spark."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join

from pharmalake.sources.documents import parse_documents
from pharmalake.sources.markup import find_descendants, parse_html, text_of

ELEMENTS_SCHEMA = "array<struct<href: string, pieces: array<string>>>"


def select_elements(
    pages: DataFrame, selectors: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Replace `html` with one array column per (id, tag) selector, holding that id's descendants with that tag.

    Each element has an `href` and its text nodes in `pieces`. The column is null if the id is not found.
    """

    def parse_page(html: str) -> dict:
        elements_by_id = {
            element.get("id"): element
            for element in reversed(list(parse_html(html).iter()))
        }
        return {
            column: [
                {"href": element.get("href"), "pieces": list(element.itertext())}
                for element in find_descendants(elements_by_id[element_id], tag)
            ]
            for column, (element_id, tag) in selectors.items()
            if element_id in elements_by_id
        }

    return parse_documents(
        pages,
        "html",
        parse_page,
        ", ".join(f"{column} {ELEMENTS_SCHEMA}" for column in selectors),
    )


def element_text(element: Column) -> Column:
    return array_join(element["pieces"], "")


def select_first_table(pages: DataFrame) -> DataFrame:
    """Replace `html` with `table_rows`, the cell text for each row of the page's first table."""

    def parse_page(html: str) -> dict:
        table = next(parse_html(html).iter("table"), None)
        rows = [] if table is None else table.iter("tr")
        return {
            "table_rows": [
                [text_of(cell) for cell in row if cell.tag in ("td", "th")]
                for row in rows
            ]
        }

    return parse_documents(pages, "html", parse_page, "table_rows array<array<string>>")
