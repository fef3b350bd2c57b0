"""Reference SQL that defines the expected query results under the default settings.

Each statement lives in the ``sql`` directory of its query's package. The SQL targets DuckDB and favours
clarity over scalability. The tests validate the Spark implementations against it.
"""

import re
from importlib.resources import files

# Views shared by multiple statements, each listed after its dependencies.
_SHARED_VIEW_NAMES = (
    "usable_landings",
    "track_steps",
    "companion_pairs",
    "qualifying_times",
    "checked_messages",
    "valid_messages",
    "checked_alerts",
    "valid_alerts",
    "usable_counts",
    "logged_squares",
)


def with_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the shared views it depends on as CTEs."""
    ctes: list[str] = []
    for name in reversed(_SHARED_VIEW_NAMES):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(
                0,
                f"{name} AS (\n{(files('meadowgrid.operators') / 'sql' / f'{name}.sql').read_text()})",
            )
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def load_sql_definitions() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_shared_views(file.read_text())
        for package in ("meadowgrid.plans", "meadowgrid.streaming")
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }
