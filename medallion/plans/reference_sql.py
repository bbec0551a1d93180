"""DuckDB statements of what each query returns, kept beside the Spark code.

They are written independently of the DataFrame plans and serve as a test
of them: ``tests/`` run both over the same tables and compare. Each query
file holds one SELECT over the common table expressions in ``layers.sql``
(the breed layers) and the tables, registered as views under their names.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files("medallion.plans") / "sql"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str, history_filter: str | None = None) -> str:
    """Full DuckDB statement for query ``name``.

    ``history_filter`` optionally restricts the history rows the layers see.
    """
    return compose(_read(name), history_filter)


def compose(body: str, history_filter: str | None = None) -> str:
    """Prefix a query body with the shared layer expressions."""
    body = body.strip()
    extra = None
    if body.startswith("-- scope:"):
        # A first line "-- scope: <condition>" restricts the history rows.
        first, _, body = body.partition("\n")
        history_filter = history_filter or first[len("-- scope:"):].strip()
        body = body.strip()
    elif body.startswith("-- scope-plus:"):
        # A first line "-- scope-plus: <query>" adds that query's rows to the history.
        first, _, body = body.partition("\n")
        extra = _read(first[len("-- scope-plus:"):].strip()).strip()
        body = body.strip()
    scope = "SELECT * FROM breed_history"
    if history_filter:
        scope += f" WHERE {history_filter}"
    if extra:
        scope = f"SELECT * FROM breed_history UNION ALL BY NAME SELECT * FROM ({extra})"
    layers = _read("layers").rstrip()
    if body[:4].upper() == "WITH":
        # The query's own expressions follow the shared ones.
        layers, body = layers + ",", body[4:].lstrip()
    return f"WITH breed_history_scope AS ({scope}),\n{layers}\n{body}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _SQL_DIR.iterdir()
                  if p.name.endswith(".sql") and p.name != "layers.sql")


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in available()}
