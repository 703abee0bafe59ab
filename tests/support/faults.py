"""Stopping a job at the worst moment."""

from types import ModuleType
from unittest import mock

from pyspark import TaskContext

from skysweep.filesystem import FileSystem


class Stopped(Exception):
    """Stands for a crash."""


def crash_before_commit():
    """Within the block, a load writes all its data and then fails to commit."""
    return mock.patch.object(FileSystem, "publish_text", side_effect=Stopped)


def fail_first_attempts(module: ModuleType, function: str):
    """Within the block, a task's first attempt dies just after the function has done its work."""
    original = getattr(module, function)

    def unreliable(*arguments):
        result = original(*arguments)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor was lost.")
        return result

    # Executors cannot import the tests, so the stand-in travels with the package's own code.
    unreliable.__module__ = module.__name__
    return mock.patch.object(module, function, unreliable)
