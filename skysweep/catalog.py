"""Discover job modules by the entry point function they define."""

import importlib
import pkgutil
from types import ModuleType

from skysweep import plans, streaming


def discover_batch_jobs() -> dict[str, ModuleType]:
    """Return the modules that define a ``run`` function, keyed by name."""
    return _find_modules_with("run", plans)


def discover_stream_jobs() -> dict[str, ModuleType]:
    """Return the modules that define a ``start`` function, keyed by name."""
    return _find_modules_with("start", streaming)


def get_job_description(job: ModuleType) -> str:
    return job.__doc__.splitlines()[0]


def _find_modules_with(entry_point: str, package: ModuleType) -> dict[str, ModuleType]:
    module_infos = pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    modules = (importlib.import_module(info.name) for info in module_infos)
    return {
        m.__name__.rpartition(".")[2]: m for m in modules if hasattr(m, entry_point)
    }
