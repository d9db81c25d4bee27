"""DuckDB reference queries that reproduce each job's output for its default parameters.

These are only run by the tests, which compare each job with its query over views named after the
raw inputs. A ``{{name}}`` placeholder expands to the contents of ``name.sql`` as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def _render_sql_template(path: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        return (
            f"(\n{_render_sql_template(next(_SQL_DIR.rglob(f'{placeholder[1]}.sql')))})"
        )

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8"))


def get_job_sql(job: Callable) -> str | None:
    """Return a job's query from the ``sql`` directory next to its module, or ``None`` if absent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _render_sql_template(path) if path.exists() else None
