"""Expected-result SQL for DuckDB: for each query with a fixed result, a statement over the raw
tables (registered as views under their own names) that states what the query returns.
The statements are independent re-statements used to test the Spark jobs."""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, one ``<name>.sql`` file each."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
