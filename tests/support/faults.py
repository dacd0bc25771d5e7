"""Fault injection for simulating a job crash at a specific point."""

from contextlib import contextmanager

import pytest


@contextmanager
def crashing(target_class: type, method_name: str, before: bool = False):
    """Inject a crash into the first call of a method and assert that the block raises it.

    The crash occurs after the method returns, or before it runs if ``before`` is true.
    """
    original_method = getattr(target_class, method_name)

    def crash(*args, **kwargs):
        if not before:
            original_method(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="simulated crash"
    ):
        monkeypatch.setattr(target_class, method_name, crash)
        yield
