"""Discovery of the jobs and reports that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from cardpulse import jobs, learning, reports, streaming


def batch_jobs() -> dict[str, Callable]:
    """Return the reports, batch jobs and ML jobs that require only a session and an input directory."""
    discovered = _discover_jobs(["spark", "data_dir"], reports, jobs, learning)
    return {
        name: function
        for name, function in discovered.items()
        if not get_required_options(function)
    }


def warehouse_jobs() -> dict[str, Callable]:
    """Return the reports and jobs that run on existing warehouse tables."""
    return _discover_jobs(["spark", "warehouse_dir"], reports, jobs)


def streaming_jobs() -> dict[str, Callable]:
    """Return the streaming jobs, which incrementally update a table from an inbox directory."""
    return _discover_jobs(["live"], streaming)


def get_required_options(job: Callable) -> list[str]:
    """Return the names of a job's required parameters, excluding the session and the directory."""
    return [
        p.name
        for p in list(inspect.signature(job).parameters.values())[2:]
        if p.default is p.empty
    ]


def _discover_jobs(
    leading_params: list[str], *packages: ModuleType
) -> dict[str, Callable]:
    discovered = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    not name.startswith("_")
                    and list(inspect.signature(function).parameters)[
                        : len(leading_params)
                    ]
                    == leading_params
                ):
                    discovered[name] = function
    return dict(sorted(discovered.items()))
