"""Registry of jobs by name, with equivalent SQL for some of them."""

import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from velocensus import jobs, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[tuple[str, Job]]:
    """Yield (name, job) for each public function requiring exactly ``spark`` and ``input_dir``."""
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "input_dir"] and not name.startswith("_"):
                yield name, function


JOBS: dict[str, Job] = {**dict(_discover_jobs(jobs)), **dict(_discover_jobs(streaming))}


def equivalent_sql() -> dict[str, str]:
    """Map job names to DuckDB queries over the input tables that return the same rows.

    A query may reference another by name; the referenced query is prepended as a CTE.
    """
    statements = {
        file.name.removesuffix(".sql"): file.read_text()
        for package in (jobs, streaming)
        for file in resources.files(package).joinpath("sql").iterdir()
    }

    def build_query(name: str) -> str:
        deps = statements.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", statements[name])
        ctes = ", ".join(f"{dep} AS ({build_query(dep)})" for dep in sorted(deps))
        return (
            f"WITH {ctes} SELECT * FROM ({statements[name]})"
            if deps
            else statements[name]
        )

    return {name: build_query(name) for name in sorted(statements)}
