"""Run the cases of a slow test concurrently. On small inputs, a single case uses little more than one core."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 4


def submit_test_cases(
    request: pytest.FixtureRequest, param_name: str, run_case: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``run_case`` for each ``param_name`` value in tests using the calling fixture, and yield futures by value."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    values = [item.callspec.params[param_name] for item in dependent_tests]
    pool = ThreadPoolExecutor(THREADS)
    yield {value: pool.submit(run_case, value) for value in values}
    pool.shutdown(cancel_futures=True)
