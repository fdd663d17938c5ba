"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each statement is in the ``sql`` folder next to its job. It is written for readability rather than
scale, and uses an approach independent of the Spark code. The tests compare the results of the two.
A statement may select from the source tables and from other statements, by their file names.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return all statements by name, each with its dependencies included as CTEs."""
    folders = [Path(__file__).parent, *extra_folders]
    statements = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.glob("*/sql/*.sql")
    }
    dependencies = {
        name: [
            table
            for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
            if table in statements
        ]
        for name, sql in statements.items()
    }
    ctes: dict[str, dict] = {}
    for name in TopologicalSorter(dependencies).static_order():
        upstream_ctes = {
            cte_name: sql
            for dep in dependencies[name]
            for cte_name, sql in ctes[dep].items()
        }
        ctes[name] = {**upstream_ctes, name: f"{name} AS (\n{statements[name]})"}
    return {
        name: f"WITH {', '.join(ctes[name].values())} SELECT * FROM {name}"
        for name in statements
    }
