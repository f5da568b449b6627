"""Fault injection helpers for failing a job at a specific point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise :class:`InjectedFailure` on calls whose positional arguments satisfy ``when``."""
    original = getattr(owner, name)

    def maybe_fail(*args, **kwargs):
        if when(*args):
            raise InjectedFailure(f"stopped at {name}")
        return original(*args, **kwargs)

    with patch.object(owner, name, maybe_fail):
        yield
