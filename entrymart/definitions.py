"""Reference SQL definitions for the Spark jobs, loaded from each package's ``sql`` directory.

Each definition specifies a job's expected output in DuckDB SQL, written for clarity rather than scale.
The tests compare the jobs against them. A ``-- uses: a, b`` directive on the first line lists the
other definitions that it depends on.
"""

from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_definitions() -> dict[str, str]:
    sql_dirs = (
        package / "sql" for package in files(__package__).iterdir() if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_definitions()


def definition(name: str) -> str:
    """Return a single SQL statement that computes the named result from views named after the input tables."""
    return build_statement(_load_definitions()[name])


def build_statement(sql: str) -> str:
    """Build a self-contained statement by prepending the query's dependencies as CTEs."""
    ctes = "".join(
        f"{name} AS (\n{_load_definitions()[name]}),\n"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}result AS (\n{sql}\n)\nSELECT * FROM result"


def _resolve_dependencies(sql: str) -> list[str]:
    header = sql.partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_definitions()[name]), name)
        )
    )
