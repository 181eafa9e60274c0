"""A pytest plugin that runs tests concurrently in a shared Spark session.

On small data a Spark job mostly waits for planning and scheduling, which leaves the other cores
idle. Tests are therefore submitted to a thread pool first, and pytest then collects their results
in order. Set TEST_THREADS=1 to run them sequentially, which is better for debugging.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from _pytest.runner import runtestprotocol

# These fixtures modify process-wide state, so tests that use them run on the main thread.
_PROCESS_WIDE_FIXTURES = {"capsys", "monkeypatch"}


class ConcurrentTestPlugin:
    def __init__(self):
        self._threads = int(os.environ.get("TEST_THREADS", min(os.cpu_count(), 6)))
        self._pool = ThreadPoolExecutor(self._threads)
        self._outcomes: dict[str, Future] = {}
        self._starting = False

    @pytest.hookimpl(wrapper=True)
    def pytest_runtestloop(self, session: pytest.Session):
        items = [
            item
            for item in session.items
            if _PROCESS_WIDE_FIXTURES.isdisjoint(item.fixturenames)
        ]
        will_run = not (session.config.option.collectonly or session.testsfailed)
        try:
            if will_run and self._threads > 1 and len(items) > 1:
                self._starting = True
                for item, next_item in zip(
                    items, [*items[1:], session.items[0]], strict=True
                ):
                    runtestprotocol(item, log=False, nextitem=next_item)
                self._starting = False
            return (yield)
        finally:
            self._pool.shutdown(cancel_futures=True)

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        test_func = pyfuncitem.obj
        if self._starting:
            kwargs = {
                name: pyfuncitem.funcargs[name]
                for name in inspect.signature(test_func).parameters
            }
            self._outcomes[pyfuncitem.nodeid] = self._pool.submit(test_func, **kwargs)
        elif pyfuncitem.nodeid in self._outcomes:
            self._outcomes.pop(pyfuncitem.nodeid).result()
        else:
            return None
        return True
