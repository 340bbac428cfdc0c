"""Reference DuckDB SQL for the jobs, stored in the `sql` directory next to each job's code.

The statements are an independent, deliberately naive implementation that tests compare the jobs against. A file
may select from another by name, and may apply the macros below to a column or list element.
"""

import re
from functools import cache
from pathlib import Path

SQL_MACROS = {
    "ndc11_of": r"""(CASE WHEN regexp_full_match(@, '\d{11}') THEN @
        WHEN regexp_full_match(@, '\d{4}-\d{4}-\d{2}|\d{5}-\d{3}-\d{2}|\d{5}-\d{4}-\d{1,2}')
        THEN lpad(split_part(@, '-', 1), 5, '0') || lpad(split_part(@, '-', 2), 4, '0')
            || lpad(split_part(@, '-', 3), 2, '0') END)""",
    "number_text": r"(CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN trim(@) END)",
    "integer_text": r"(CASE WHEN regexp_full_match(@, ' *[+-]?\d+ *') THEN trim(@) END)",
    "html_text": """replace(replace(replace(replace(regexp_replace(@, '<[^>]*>', '', 'g'),
        '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')""",
}


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parents[1].glob("*/sql/*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the SQL files that the query depends on, directly or transitively, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        if name in _read_sql_files()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql_files()[name]), name)
        )
    )


def complete(sql: str) -> str:
    """Build a single statement over the landed tables by inlining dependencies as CTEs and expanding macros."""
    ctes = [
        f"{name} AS (\n{_read_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([\w.\[\]]+)\)"
    return re.sub(
        macro_pattern,
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
        statement,
    )


def render_statement(name: str) -> str:
    """Return the statement in `<name>.sql` with its dependencies and macros expanded."""
    return complete(_read_sql_files()[name])


def list_statement_names() -> set[str]:
    return set(_read_sql_files())
