"""Complete jobs: each function takes a session and a table folder and returns a DataFrame."""

from importlib import resources


def reference_sql(name: str) -> str:
    """An independent SQL statement of what job ``name`` returns, for cross-checking.

    The statements read the tables as views under their own names and run on any engine
    with standard SQL and a few common functions (they are checked with DuckDB).
    """
    return resources.files("cartlens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("cartlens.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
