"""Running independent Spark jobs of one step at the same time.

Spark schedules jobs submitted from several driver threads side by side, so
tables that do not depend on each other are written concurrently and small
tables do not leave the cluster idle while a large one finishes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_JOBS = 4


def run_all(tasks: dict, max_workers: int = MAX_CONCURRENT_JOBS) -> dict:
    """Run ``name -> callable`` concurrently; returns ``name -> result``, re-raising the first error."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
