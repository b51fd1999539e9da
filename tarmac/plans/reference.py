"""Reference SQL (DuckDB dialect) stating what each report returns.

The statements are independent restatements of the reports, kept beside the Spark code as
`sql/<report>.sql` files and used by the tests as an oracle. Each one reads the views
`ontime_rows`, `airports` and `code_tables`; the shared flight stages (`conformed`, `cleaned`,
`normalized`, ...) come from `sql/stages.sql` and are put in front as a WITH list.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("tarmac.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("tarmac.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "stages.sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for report `name`."""
    body = _read(name).lstrip()
    if body[:4].upper() == "WITH":
        # The report's own CTEs continue the shared list.
        return f"WITH\n{_read('stages')},\n{body[4:]}"
    return f"WITH\n{_read('stages')}\n{body}"
