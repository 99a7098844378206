"""SQL specifications for the results of the predefined queries.

Each `.sql` file reads the lake's datasets by name. It can also depend on the results of other files, which it declares
in a `-- uses: first, second` line.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_statements() -> dict[str, str]:
    folders = (folder for folder in files(__package__).iterdir() if folder.is_dir())
    sql_files = (
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of a SQL file in topological order."""
    uses_match = re.search(
        r"^-- uses: (.*)$", _load_sql_statements()[name], re.MULTILINE
    )
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def build_specification_sql(name: str) -> str:
    """Build a self-contained DuckDB query for `<name>.sql`, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
