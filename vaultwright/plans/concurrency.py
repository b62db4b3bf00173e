"""Running independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def in_parallel(tasks: list[Callable[[], None]], workers: int = 8) -> None:
    """Run independent jobs concurrently from driver threads; Spark schedules their tasks
    side by side. The first failure is raised after all tasks have stopped."""
    if len(tasks) <= 1 or workers <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
