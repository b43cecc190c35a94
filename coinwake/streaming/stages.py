"""Orchestration of multiple streaming jobs as a single application."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import chain
from threading import Event
from typing import Self

from pyspark.sql.streaming import StreamingQuery

from coinwake.streaming.job import EMIT_INTERVAL, run_jobs_to_completion, start_queries

log = logging.getLogger(__name__)

_POLL_INTERVAL = 0.5


class StagedPipeline(ABC):
    """A pipeline of dependent jobs, each exposed as a lazily initialized attribute.

    Each job has its own checkpoint under the checkpoint root, so it can be stopped, resumed or run independently.
    """

    @abstractmethod
    def tiers(self) -> Sequence[Sequence[str]]:
        """Return job names grouped into tiers, from upstream to downstream. Jobs within a tier are independent."""

    def start(
        self, checkpoint: str, interval: float = EMIT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start all jobs to process input as it arrives, and return their queries, upstream first."""
        job_names = chain.from_iterable(self.tiers())
        queries_per_job = (
            getattr(self, name).launch(f"{checkpoint}/{name}", interval)
            for name in job_names
        )
        return start_queries(chain.from_iterable(queries_per_job))

    def drain(self, checkpoint: str) -> Self:
        """Process the currently available input through all jobs, one tier at a time."""
        for tier in self.tiers():
            run_jobs_to_completion(
                {f"{checkpoint}/{name}": getattr(self, name) for name in tier}
            )
        return self


def stop_queries(queries: Sequence[StreamingQuery]) -> None:
    """Stop queries sequentially. An interrupted micro-batch is reprocessed on restart."""
    for query in queries:
        query.stop()


def supervise_queries(queries: Sequence[StreamingQuery], shutdown: Event) -> None:
    """Block until ``shutdown`` is set or a query terminates, then stop all queries. Re-raises a query's failure."""
    try:
        while not shutdown.wait(_POLL_INTERVAL):
            for query in queries:
                if not query.isActive:
                    query.awaitTermination()
                    return
    finally:
        log.info("stopping %d streaming queries", len(queries))
        stop_queries(queries)
