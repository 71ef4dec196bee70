"""Look up jobs and their reference SQL by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all subpackages, keyed by name."""
    subpackages = [
        info.name for info in pkgutil.iter_modules([str(_PLANS_DIR)]) if info.ispkg
    ]
    modules = [
        import_module(f"{__package__}.{subpackage}.jobs") for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(job: Job, suffix: str = "") -> str | None:
    """Return the DuckDB query for the job's expected result, or ``None`` if there is none.

    The query reads views named after the dataset's tables. If SQL can express only part of the
    result, pass that part's name as ``suffix`` to load ``<job>_<suffix>.sql``.
    """
    name = f"{job.__name__}_{suffix}" if suffix else job.__name__
    sql_path = Path(inspect.getfile(job)).with_name(f"{name}.sql")
    if not sql_path.exists():
        return None
    common_sql = (_PLANS_DIR / "common_terms.sql").read_text(encoding="utf-8")
    return f"{common_sql}\nSELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
