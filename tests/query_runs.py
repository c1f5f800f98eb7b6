"""Run each built-in job once per data directory. Jobs run concurrently because one alone leaves most cores idle."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pairmill.queries


def discover_jobs():
    module_names = (
        info.name for info in pkgutil.iter_modules(pairmill.queries.__path__)
    )
    modules = (
        import_module(f"pairmill.queries.{name}")
        for name in module_names
        if not name.endswith(("_sql", "inputs"))
    )
    return [
        job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    ]


class QueryRuns:
    def __init__(self, sessions):
        """Submit all jobs. ``sessions`` maps each data directory to the SparkSession that runs its jobs."""
        self._sessions, self._rows = sessions, {}
        self._pool = ThreadPoolExecutor(3)
        cases = [(job, data_dir) for job in discover_jobs() for data_dir in sessions]
        self._started = {
            case: self._pool.submit(self._collect, *case) for case in cases
        }

    def _collect(self, job, data_dir):
        return job(self._sessions[data_dir], data_dir).collect()

    def rows(self, job, data_dir):
        """Return the job's rows and cache them. If the job is still queued, run it now in the calling thread."""
        if (job, data_dir) not in self._rows:
            future = self._started[job, data_dir]
            self._rows[job, data_dir] = (
                self._collect(job, data_dir) if future.cancel() else future.result()
            )
        return self._rows[job, data_dir]

    def stop(self):
        self._pool.shutdown(cancel_futures=True)
