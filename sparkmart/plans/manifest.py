"""Running one independent chain per manifest table.

Each chain is its own set of Spark jobs. Chains are submitted from a small thread pool
so that the jobs of small tables run beside those of large ones instead of queueing
behind them (Spark schedules jobs from several threads of one session). A failing
chain does not stop the others; its exception is returned in its place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Sequence, TypeVar

T = TypeVar("T")

DEFAULT_PARALLEL_CHAINS = 4


def run_chains(
    tables: Sequence[str],
    chain: Callable[[str], T],
    parallel: int = DEFAULT_PARALLEL_CHAINS,
) -> list[tuple[str, T | None, BaseException | None]]:
    """Run ``chain(table)`` for every table; return (table, result, error) in manifest order."""

    def attempt(table: str):
        try:
            return table, chain(table), None
        except Exception as exc:  # the error is this table's reported outcome
            return table, None, exc

    if parallel <= 1 or len(tables) <= 1:
        return [attempt(t) for t in tables]
    with ThreadPoolExecutor(max_workers=min(parallel, len(tables))) as pool:
        return list(pool.map(attempt, tables))
