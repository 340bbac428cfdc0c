"""Discover the library's jobs, models and file layouts, indexed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from pharmalake.plans.model import Model, resolve_lineage
from pharmalake.sources.delimited import Layout
from pharmalake.sources.sheets import Sheet

DOMAIN_PACKAGES = """terminology classification directory products pricing labels safety payers providers households
    plans quality""".split()


def _iter_module_members() -> Iterator[object]:
    for domain in DOMAIN_PACKAGES:
        package = importlib.import_module(f"pharmalake.{domain}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for value in vars(importlib.import_module(module.name)).values():
                yield from value if isinstance(value, tuple) else [value]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each domain package's `queries` module, keyed by name."""
    functions = filter(inspect.isfunction, _iter_module_members())
    return {
        job.__name__: job
        for job in functions
        if job.__module__.endswith(".queries") and job.__name__[0] != "_"
    }


def discover_models() -> dict[str, Model]:
    return {
        model.name: model
        for model in resolve_lineage(
            *(value for value in _iter_module_members() if isinstance(value, Model))
        )
    }


def discover_layouts() -> dict[str, Layout]:
    """Return the layouts of delimited datasets whose records load directly into a raw table."""
    models = discover_models()
    layouts = {
        value.dataset: value
        for value in _iter_module_members()
        if isinstance(value, Layout)
    }
    return {
        name: layout
        for name, layout in layouts.items()
        if name in models and models[name].dataset == name
    }


def discover_sheets() -> dict[str, Sheet]:
    return {
        value.dataset: value
        for value in _iter_module_members()
        if isinstance(value, Sheet)
    }
