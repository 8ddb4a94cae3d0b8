"""Fault injection: fail a job after its files are written, just before or after the commit."""

from contextlib import contextmanager

import pytest

from rigtally.sources import filesystem

INTERRUPT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_commit(dataset_name):
    """Inject and expect a failure just before a write to the named dataset is committed."""
    with _interrupt_write(dataset_name, publish=False):
        yield


@contextmanager
def stopped_after_commit(dataset_name):
    """Inject and expect a failure just after a write to the named dataset is committed."""
    with _interrupt_write(dataset_name, publish=True):
        yield


@contextmanager
def _interrupt_write(dataset_name, publish):
    original_touch = filesystem.touch

    def failing_touch(spark, location):
        is_target_commit = f"/{dataset_name}/_commits/" in location
        if publish or not is_target_commit:
            original_touch(spark, location)
        if is_target_commit:
            raise RuntimeError(INTERRUPT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INTERRUPT_MESSAGE
    ):
        patch.setattr(filesystem, "touch", failing_touch)
        yield
