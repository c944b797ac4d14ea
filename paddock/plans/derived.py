"""Presentation tables computed in one pass from the delivered feed tables.

These give the state an incremental, delivery-by-delivery run reaches after
its last delivery, without running the deliveries one after another: each
delivery's rows are built side by side (keyed by ``file_date``) and the
merge order is resolved with one aggregation per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from paddock.plans import presentation as P
from paddock.plans.state import DEFAULT_SOURCE, cleaned_batches, shaped_all
from paddock.sources.delivered import DeliveredTables


def race_results_runs(tables: DeliveredTables, up_to: str | None = None, now: Column | None = None,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """The rows every delivery's race_results run merges, keyed by ``file_date``."""
    needed = ["constructor_id", "grid", "fastest_lap", "time", "points", "position"]
    return P.race_results_rows(
        cleaned_batches(tables, "results", source, now, up_to, needed),
        shaped_all(tables, "races", source, now, up_to),
        shaped_all(tables, "circuits", source, now, up_to),
        shaped_all(tables, "drivers", source, now, up_to),
        shaped_all(tables, "constructors", source, now, up_to),
        now,
    )


def race_results_state(tables: DeliveredTables, up_to: str | None = None, now: Column | None = None) -> DataFrame:
    """race_results after every delivery up to ``up_to``."""
    return P.race_results_from_runs(race_results_runs(tables, up_to, now))


def driver_standings_state(tables: DeliveredTables, up_to: str | None = None) -> DataFrame:
    return P.driver_standings(race_results_state(tables, up_to))


def constructor_standings_state(tables: DeliveredTables, up_to: str | None = None) -> DataFrame:
    return P.constructor_standings(race_results_state(tables, up_to))


def calculated_runs(tables: DeliveredTables, up_to: str | None = None) -> DataFrame:
    """The rows every delivery's calculated_race_results merge sees, keyed by ``file_date``."""
    return P.calculated_run_rows(
        cleaned_batches(tables, "results", up_to=up_to, columns=["constructor_id", "position", "points"]),
        shaped_all(tables, "drivers", up_to=up_to),
        shaped_all(tables, "constructors", up_to=up_to),
        shaped_all(tables, "races", up_to=up_to),
    )


def calculated_state(tables: DeliveredTables, up_to: str | None = None, today: Column | None = None) -> DataFrame:
    """calculated_race_results after every delivery up to ``up_to``."""
    return P.calculated_from_runs(calculated_runs(tables, up_to), today)
