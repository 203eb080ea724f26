"""Registry of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from skylag import plans, streaming
from skylag.streaming.alerts import DelayAlerts
from skylag.streaming.boards import (
    DailyOriginDelay,
    RouteCarrierMeans,
    SlidingCarrierDelay,
)
from skylag.streaming.corrections import CorrectedCarrierRanking, LatestFlightState
from skylag.streaming.flights import DistinctMessages, FlightLanding
from skylag.streaming.itineraries import AllItineraries, ItineraryStore
from skylag.streaming.records import RawArchive, ReaderPositions, TextRecords
from skylag.streaming.timely import TimelyItineraries
from skylag.streaming.tokens import FrequentTokens, IntervalCounts, RunningCounts

TOPIC_JOBS = {
    "landing": FlightLanding,
    "distinct-messages": DistinctMessages,
    "latest-state": LatestFlightState,
    "corrected-ranking": CorrectedCarrierRanking,
    "route-means": RouteCarrierMeans,
    "daily-board": DailyOriginDelay,
    "sliding-ranking": SlidingCarrierDelay,
    "alerts": DelayAlerts,
    "itinerary-store": ItineraryStore,
    "all-itineraries": AllItineraries,
    "timely-itineraries": TimelyItineraries,
}

SHARD_JOBS = {
    "text-records": TextRecords,
    "raw-archive": RawArchive,
    "positions": ReaderPositions,
    "interval-counts": IntervalCounts,
    "running-counts": RunningCounts,
    "frequent-tokens": FrequentTokens,
}


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `plans` and `streaming` that take `(spark, data_dir)`."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_description(job: Callable[..., object]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_parameter(job: Callable[..., object], parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters
