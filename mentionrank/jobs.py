"""Job registry: the functions in ``plans`` and ``streaming`` that take ``(spark, input_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from mentionrank import plans, streaming


def _find_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                arg_names = (
                    inspect.getfullargspec(member).args if is_module_function else []
                )
                if arg_names[:2] == ["spark", "input_dir"]:
                    yield name, member


JOBS = dict(_find_jobs())


def needs_only_input(name: str) -> bool:
    """Check whether a job requires no arguments other than ``spark`` and ``input_dir``."""
    params = list(inspect.signature(JOBS[name]).parameters.values())[2:]
    return all(param.default is not param.empty for param in params)
