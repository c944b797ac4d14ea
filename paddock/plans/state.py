"""Processed tables after a run of deliveries, computed in one pass.

Loading deliveries one by one (``paddock.plans.ingestion``) ends in a state
that can also be computed directly from the delivered feed tables:

* a dimension is replaced whole by each delivery, so it ends as the rows of
  the last delivery, repeats included;
* a fact is upserted by its merge key, so each key ends with its row from the
  latest delivery that sent it (after that delivery's cleaning).

One aggregation per fact replaces a chain of per-delivery jobs, which is how a
backfill or a rebuild should run at scale.  The tests check that both routes
give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.quality import latest_by_key, reject_null
from paddock.plans.lakehouse import Lakehouse, partition_columns
from paddock.plans.shaping import clean_fact, shape
from paddock.sources.delivered import DeliveredTables
from paddock.sources.feeds import feed

# Default data-source label written to the lineage column ``source``: the name
# of the public motor-racing results API the feeds come from.
DEFAULT_SOURCE = "Ergast API"


def shaped_all(tables: DeliveredTables, name: str, source: str = DEFAULT_SOURCE, now: Column | None = None,
               up_to: str | None = None) -> DataFrame:
    """Every delivery of a feed, shaped, with its own ``file_date``."""
    raw = tables.table(name)
    if up_to is not None:
        raw = raw.filter(F.col("file_date") <= F.lit(up_to))
    return shape(name, raw, source, F.col("file_date"), now)


def cleaned_batches(tables: DeliveredTables, name: str, source: str = DEFAULT_SOURCE,
                    now: Column | None = None, up_to: str | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Every delivery of a fact feed, shaped and cleaned per delivery.

    Restricted to one ``file_date``, this equals the processed rows that
    delivery's load wrote.
    """
    return clean_fact(name, shaped_all(tables, name, source, now, up_to), columns)


def dimension_state(tables: DeliveredTables, name: str, file_date: str, source: str = DEFAULT_SOURCE,
                    now: Column | None = None) -> DataFrame:
    """A processed dimension as loaded from delivery ``file_date`` (it replaces the table)."""
    return shape(name, tables.batch(name, file_date), source, file_date, now)


def fact_state(tables: DeliveredTables, name: str, up_to: str | None = None, source: str = DEFAULT_SOURCE,
               now: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """A processed fact after loading every delivery up to ``up_to`` in order.

    ``columns`` restricts the result to the columns a query needs (keys are
    always kept), which keeps the rest out of both shuffles.
    """
    spec = feed(name)
    if name == "results":
        return latest_by_key(cleaned_batches(tables, name, source, now, up_to, columns), list(spec.merge_keys))
    # Rows that agree on the merge key and the delivery are exact copies, so
    # the last delivery's row per key is found in one aggregation; the
    # per-delivery collapse of copies is implied.
    shaped = reject_null(shaped_all(tables, name, source, now, up_to), spec.required)
    if columns is not None:
        keep = ["file_date", *spec.merge_keys, *[c for c in columns if c not in spec.merge_keys]]
        shaped = shaped.select(*[c for c in shaped.columns if c in keep])
    return latest_by_key(tables.dealt_out(name, shaped, spec.merge_keys), list(spec.merge_keys))


def stored_fact_state(tables: DeliveredTables, lake: Lakehouse, name: str, up_to: str | None = None) -> DataFrame:
    """``fact_state`` with its partition column, the rows of a partition together in one task.

    A row's key tells its partition, so rows are brought together by partition at once and the
    latest of each key is found there.  Written without ``spread``, they are not moved again.
    """
    spec, partition = feed(name), partition_columns(name)
    if name == "results":
        rows = cleaned_batches(tables, name, up_to=up_to)
    else:
        rows = reject_null(shaped_all(tables, name, up_to=up_to), spec.required)
    rows = lake.with_partition(name, rows).repartition(*partition)
    return latest_by_key(tables.dealt_out(name, rows, partition), [*partition, *spec.merge_keys])


def processed_state(tables: DeliveredTables, name: str, last: str | None = None,
                    source: str = DEFAULT_SOURCE, now: Column | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Any processed table after loading every delivery up to ``last`` (default: all)."""
    spec = feed(name)
    if spec.is_fact:
        return fact_state(tables, name, last, source, now, columns)
    return dimension_state(tables, name, last or tables.last_delivery(), source, now)
