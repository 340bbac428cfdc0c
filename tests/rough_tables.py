"""Build a copy of the landed tables with synthetic, deliberately corrupted rows appended for testing."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from pharmalake.sources.landed import LANDED_TABLES

ADDED_ROW_FRACTION = 0.15

# Tables that allow duplicate rows, mapped to their non-nullable columns.
NON_NULL_COLUMNS = {
    "rxnrel": {"sab"},
    "rxnsat": {"atn", "sab"},
    "ndc_product": {"listing"},
    "ndc_package": {"listing", "productid", "productndc"},
    "nadac": {"effective_date", "ndc", "ndc_description"},
    "recall_reports": set(),
    "api_responses": {"source", "url"},
}
TRUNCATABLE_COLUMNS = (
    "response",
    "openfda",
    "product_description",
    "packagedescription",
    "pharm_classes",
    "atv",
)
LAST_HEADER_LINE = 9


def _truncate_randomly(text: str, rng: random.Random) -> str:
    return text[: rng.randrange(len(text) + 1)]


def _mutate_row(
    row: dict, other: dict, non_null_columns: set[str], rng: random.Random
) -> dict:
    """Return a copy of the row with random values nulled, truncated or replaced with those from `other`."""
    row = dict(row)
    for column in rng.sample(list(row), rng.randrange(3)):
        row[column] = (
            other[column] if column in non_null_columns or rng.random() < 0.6 else None
        )
    for column in TRUNCATABLE_COLUMNS:
        if row.get(column) and rng.random() < 0.2:
            row[column] = _truncate_randomly(row[column], rng)
    return row


def _make_atom_variant(atom: dict, other: dict, index: int, rng: random.Random) -> dict:
    column = rng.choice(["str", "suppress", "cvf", "tty", "lat"])
    return atom | {"rxaui": f"X{index}", column: other[column]}


def _corrupt_line(line: dict, line_counts: Counter, rng: random.Random) -> dict:
    text = line["line_text"]
    start = rng.randrange(len(text) + 1)
    mutated = (
        text[:start]
        + rng.choice(["", "", " ", '"', "é"])
        + text[start + rng.randrange(6) :]
    )
    line_counts[line["file_name"]] += 1
    return line | {
        "line_no": line_counts[line["file_name"]],
        "line_text": rng.choice(
            [text, mutated, mutated, text[5:], _truncate_randomly(text, rng)]
        ),
    }


def _generate_fuzzed_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    pairs = [rng.choices(rows, k=2) for _ in range(int(len(rows) * ADDED_ROW_FRACTION))]
    if table_name in NON_NULL_COLUMNS:
        return [
            _mutate_row(row, other, NON_NULL_COLUMNS[table_name], rng)
            for row, other in pairs
        ]
    if table_name == "rxnconso":
        return [
            _make_atom_variant(row, other, index, rng)
            for index, (row, other) in enumerate(pairs)
        ]
    if table_name == "landed_lines":
        line_counts = Counter(row["file_name"] for row in rows)
        return [
            _corrupt_line(row, line_counts, rng)
            for row, _ in pairs
            if row["line_no"] > LAST_HEADER_LINE
        ]
    return [row for row, _ in pairs] if table_name == "label_documents" else []


def write_fuzzed_copy(source_dir: str, target_dir: str, seed: int = 7) -> None:
    for table in LANDED_TABLES:
        original = pq.read_table(f"{source_dir}/{table.name}.parquet")
        rows = original.to_pylist()
        rows += _generate_fuzzed_rows(table.name, rows, random.Random(seed))
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema),
            f"{target_dir}/{table.name}.parquet",
        )
