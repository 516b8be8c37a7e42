"""Fault injection for simulating a crash in the middle of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(
    owner: type, method: str, *, after: bool = False, at_call: int = 1
) -> Iterator[None]:
    """Inject a crash before (or ``after``) the given method call and assert the block raises."""
    original: Callable = getattr(owner, method)
    call_count = 0

    def crashing_method(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count < at_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("simulated stop")

    with patch.object(owner, method, crashing_method), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
