"""Reference SQL for the queries, in DuckDB's dialect. Tests compare the Spark results against these definitions.

Each file in ``sql/`` contains one SELECT, which may reference another file's result by that file's name.
"""

import re
from graphlib import TopologicalSorter
from importlib import resources


def sql_definitions() -> dict[str, str]:
    """Return each definition as a standalone statement over the source tables, with its dependencies as CTEs."""
    files = (resources.files(__package__) / "sql").iterdir()
    bodies = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    deps = {
        name: set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body)) & bodies.keys()
        for name, body in bodies.items()
    }

    cte_order: dict[str, list[str]] = {}
    for name in TopologicalSorter(deps).static_order():
        cte_order[name] = list(
            dict.fromkeys(
                [*(cte for dep in sorted(deps[name]) for cte in cte_order[dep]), name]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(f"{cte} AS (\n{bodies[cte]})" for cte in cte_order[name])
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(bodies)}
