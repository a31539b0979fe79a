"""Job discovery and argument parsing."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tallyvane import plans, streaming

Job = Callable[..., DataFrame]

_BOOLEANS = {"true": True, "false": False}


def discover_table_jobs() -> dict[str, Job]:
    """Return public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def parse_arguments(job: Job, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into kwargs, supporting ISO dates and comma-separated lists."""
    parameters, kwargs = job_parameters(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it has {list(parameters)}."
            )
        kwargs[name] = _convert(raw_value, parameters[name].annotation)
    return kwargs


def _convert(raw_value: str, annotation: Any) -> Any:
    type_args = get_args(annotation)
    if get_origin(annotation) is Sequence:
        return [_convert(item, type_args[0]) for item in raw_value.split(",") if item]
    if type_args:
        return _convert(raw_value, type_args[0])
    if annotation in (date, datetime):
        return annotation.fromisoformat(raw_value)
    if annotation is bool:
        if raw_value not in _BOOLEANS:
            raise ValueError(f"Expected true or false, not {raw_value}.")
        return _BOOLEANS[raw_value]
    return annotation(raw_value)
