"""Reference queries in plain DuckDB SQL over the input tables, one file per job.

The queries favour readability over performance. A file can depend on other files by declaring
them in a `-- uses: a, b` directive.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Load `<name>.sql` as a self-contained statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
