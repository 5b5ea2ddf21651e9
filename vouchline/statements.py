"""Reference SQL for the results of the jobs and reports, in DuckDB's dialect.

The statements are stored in an ``sql`` folder next to the code they describe and are written for clarity rather than
scale. The tests compare every result with its reference statement. A statement reads the input tables by name and the
run parameters from the single-row table ``run``. A ``$name`` placeholder refers to another statement.
"""

import re
from pathlib import Path

from vouchline.settings import DEFAULT_RUN, Run


def load_sql_statement(name: str, run: Run = DEFAULT_RUN) -> str:
    """Load ``<name>.sql`` and render it as an executable statement."""
    return render_sql(f"SELECT * FROM ${name}", run)


def render_sql(template: str, run: Run = DEFAULT_RUN) -> str:
    """Render ``template``, defining the ``run`` CTE and inlining each ``$name`` statement as a subquery."""
    run_query = f"SELECT TIMESTAMP '{run.as_of}' AS as_of, '{run.version}' AS version"
    return f"WITH run AS ({run_query})\nSELECT * FROM {_render_subquery(template)}"


def _render_subquery(template: str) -> str:
    return (
        "(\n"
        + re.sub(
            r"\$(\w+)",
            lambda match: _render_subquery(_read_sql_file(match[1])),
            template.strip(),
        )
        + "\n)"
    )


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
