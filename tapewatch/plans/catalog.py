"""Job discovery and lookup of SQL definitions by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in each subpackage's `jobs` module, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module_info.ispkg
    )
    modules = (import_module(f"{__package__}.{package}.jobs") for package in packages)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Return a job's reference SQL, or None if it has none. Each `${ref}` expands to the SQL of that name."""
    path = next(_PLANS_DIR.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    template = Template(path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )
