"""Fault injection that fails a job after it writes its data but before it writes the completion marker."""

from contextlib import contextmanager
from unittest import mock

from dayloom.sources import files


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_before_marker(part_of_path: str):
    original_touch = files.touch

    def touch_or_raise(spark, path):
        if part_of_path in path:
            raise Stopped(path)
        original_touch(spark, path)

    with mock.patch.object(files, "touch", touch_or_raise):
        yield
