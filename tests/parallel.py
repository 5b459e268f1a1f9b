"""Run many small Spark jobs concurrently. On test-sized data, single-threaded query planning dominates job time."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6


def run_in_parallel(
    func: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run `func(case)` for every case and return the completed futures, each holding a result or an exception."""
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        return {case: pool.submit(func, case) for case in cases}


def get_selected_params(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's values across the module's selected tests that use the requesting fixture."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    return [
        item.callspec.params[param_name]
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
