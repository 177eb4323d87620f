"""What the live view showed after each recorded micro-batch.

The view after a batch holds the ``n`` most recent messages of that batch and all before it.
Computing it batch by batch would take one step after another, so the batches are cut into
slices of consecutive ones.  Each slice first gives its own ``n`` most recent messages.  These
lists are merged in rounds that double their reach, until every slice knows the view it
starts with.  Then all slices are replayed in parallel; none holds more than ``n`` messages
per batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra import defaults
from telemetra.functions.stats import percent
from telemetra.operators.live import ARRIVAL_ORDER

# Consecutive micro-batches that one task replays.
SLICE_BATCHES = 64
# What the headline numbers need of a message.
VIEW_COLUMNS = [*ARRIVAL_ORDER, "vehicle_id", "speed", "status", "delay_flag"]

_VIEWS = ("batch_id long, total_events long, speed_mean double, active_vehicles long, flagged long, delay_count long, "
          "top_status string, status_count long")


def _most_recent(messages: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` most recent messages of every group; each task first drops what can't be among them."""
    order = Window.partitionBy(group).orderBy(*[F.desc(c) for c in ARRIVAL_ORDER])
    return messages.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= n).drop("_place")


def views_before_slices(messages: DataFrame, n: int, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per ``slice``, the ``n`` most recent messages of all slices before it.

    ``save`` stores a frame under a name and reads it back.  After round r a list covers 2 ** r
    slices, so the rounds number the logarithm of the slices.
    """
    lists = save(_most_recent(messages, "slice", n), "lists-0")
    first, last = lists.agg(F.min("slice"), F.max("slice")).first()
    reach = 1
    while first is not None and reach <= last - first:
        earlier = lists.withColumn("slice", F.col("slice") + reach).filter(F.col("slice") <= last)
        lists = save(_most_recent(lists.unionByName(earlier), "slice", n), f"lists-{reach}")
        reach *= 2
    return lists.withColumn("slice", F.col("slice") + 1)


def _replay(n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def replay(messages: pd.DataFrame) -> pd.DataFrame:
        """Headline figures after each batch of a slice; rows without a batch are the view at its start."""
        messages = messages.sort_values(ARRIVAL_ORDER, ascending=False, ignore_index=True)
        speed = messages["speed"].to_numpy(dtype=float)
        vehicle, _ = pd.factorize(messages["vehicle_id"])
        status, names = pd.factorize(messages["status"], sort=True)
        flag = messages["delay_flag"].map({True: 1, False: 0}).fillna(-1).to_numpy(dtype=int)
        view = np.flatnonzero(messages["batch_id"].isna())
        rows = []
        for batch, new in messages.groupby("batch_id").indices.items():
            # Places follow the order of arrival, most recent first.
            view = np.sort(np.concatenate([view, new]))[:n]
            live = view[~np.isnan(speed[view])]
            counts = np.bincount(status[live][status[live] >= 0], minlength=1)
            top = int(counts.argmax())
            vehicles = vehicle[live]
            rows.append((
                int(batch), len(live), float(speed[live].mean()) if len(live) else 0.0, len(np.unique(vehicles[vehicles >= 0])),
                int((flag[live] >= 0).sum()), int((flag[live] == 1).sum()),
                names[top] if counts[top] else None, int(counts[top]) if counts[top] else None,
            ))
        columns = [field.split()[0] for field in _VIEWS.split(", ")]
        return pd.DataFrame(rows, columns=columns).astype({"status_count": "Int64"})

    return replay


def live_view_timeline(
    messages: DataFrame,
    offsets: DataFrame,
    save: Callable[[DataFrame, str], DataFrame],
    n: int = defaults.RECENT_EVENTS,
    slice_batches: int = SLICE_BATCHES,
) -> DataFrame:
    """The live view's headline numbers after every micro-batch that holds messages.

    ``messages`` has typed live events, one per message, with their ``batch_id``.  As in the
    running view, messages without a speed take up places in it but aren't counted.
    """
    newest = _most_recent(messages.select("batch_id", *VIEW_COLUMNS), "batch_id", n)
    newest = save(newest.withColumn("slice", F.floor(F.col("batch_id") / slice_batches)), "newest")
    at_start = views_before_slices(newest.drop("batch_id"), n, save).withColumn("batch_id", F.lit(None).cast("long"))
    views = newest.unionByName(at_start).groupBy("slice").applyInPandas(_replay(n), _VIEWS)
    committed = offsets.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    share = F.when(F.col("flagged") > 0, F.round(percent(F.col("delay_count"), F.col("total_events")), 1))
    return views.join(committed, "batch_id").select(
        "batch_id", "committed_at", "total_events", F.round("speed_mean", 2).alias("avg_speed"), "active_vehicles",
        "delay_count", share.alias("delay_pct"), "top_status", "status_count",
    )
