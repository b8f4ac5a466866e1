"""DuckDB SQL reference implementations of the jobs, using views named after the input tables.

The statements use naive constructs, such as cross joins and unpartitioned windows, to validate the distributed
plans independently. A ``${name}`` placeholder expands to the statement with that name.
"""

from importlib.resources import files
from string import Template


def list_statement_names() -> list[str]:
    """Return the sorted names of all packaged SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Load a SQL statement and recursively inline its dependencies as subqueries."""
    template = Template(files(__name__).joinpath(f"{name}.sql").read_text())
    return template.substitute(
        {
            dependency: f"(\n{render_statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
