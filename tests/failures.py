"""Fault injection helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.sources import files


@contextmanager
def stop_at_commit(number: int = 1) -> Iterator[None]:
    """Fail the wrapped job on its `number`th commit, after the data is written but before it is published."""
    original_create_text = files.create_text
    calls = []

    def create_or_fail(*args) -> None:
        calls.append(args)
        if len(calls) == number:
            raise OSError("power cut")
        original_create_text(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(files, "create_text", create_or_fail)
        yield
