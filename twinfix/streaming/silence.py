"""Alerts for terminals that fall silent while their vessel still reports.

Whether a SIM was silent can only be told once no earlier report can arrive any
more. Reports therefore wait in the state until the watermark has passed them; an
event-time timer wakes them when that happens, also if nothing new arrives. Vessel
groups are watched many at a time. Alerts are final when they are emitted.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = dt.timedelta(days=7)
ALERT_DDL = "group_id long, accessid long, last_fix timestamp, alert_time timestamp, mate_accessid long"
# Per group and SIM: its last final fix (microseconds) and whether that fix has raised an
# alert; then the fixes that are not final yet.
STATE_DDL = (
    "groups array<long>, sims array<long>, last array<long>, told array<boolean>, "
    "waiting_groups array<long>, waiting_sims array<long>, waiting array<long>"
)
#: Parts that the vessel groups are dealt to; each is watched by one call per micro-batch.
PARTS = 128


def silence_alerts(fixes: DataFrame, silence: dt.timedelta = WEEK) -> DataFrame:
    """One row for each fix after which its SIM was silent for more than ``silence``, another SIM not.

    ``fixes`` is a stream of ``group_id``, ``accessid`` and ``gpsrecord_timestamp``
    with a watermark on the time; repeated fixes change nothing. ``alert_time`` is
    the first fix of another SIM of the group beyond the silence, ``mate_accessid``
    the SIM that sent it (the smallest, if several did).
    """
    limit = int(silence.total_seconds() * 1_000_000)

    # Defined here so that it travels to the Python workers with the plan.
    def watch_group(group, known, sim, time):
        """Alerts of one group from its new final fixes in time order; brings ``known`` up to date."""
        never = np.iinfo(np.int64).max
        alerts = []
        for one in sorted(set(known) | set(sim.tolist())):
            before, done = known.get(one, (None, False))
            own = np.array(([] if before is None else [before]) + time[sim == one].tolist(), dtype=np.int64)
            mates, mate_times = sim[sim != one], time[sim != one]
            following = np.append(own[1:], never)
            first = np.searchsorted(mate_times, own + limit, side="right")
            beyond = np.append(mate_times, never)[first]
            raised = beyond < following
            raised[0] &= not done
            alerts += [(group, one, own[i], beyond[i], mates[first[i]]) for i in np.flatnonzero(raised)]
            known[one] = int(own[-1]), bool(raised[-1] or (done and len(own) == 1))
        return alerts

    def watch_groups(key, batches, state):
        groups, sims, last, told, *waiting = state.get if state.exists else [[]] * 7
        known = {}
        for group, sim, at, done in zip(groups, sims, last, told):
            known.setdefault(group, {})[sim] = (at, done)
        parts = [np.array(waiting, dtype=np.int64)]
        for batch in batches:
            times = batch["gpsrecord_timestamp"].astype("datetime64[us]").astype("int64")
            parts.append(np.stack([batch["group_id"].to_numpy(dtype=np.int64),
                                   batch["accessid"].to_numpy(dtype=np.int64), times.to_numpy()]))
        fixes = np.concatenate(parts, axis=1)
        final = fixes[2] <= state.getCurrentWatermarkMs() * 1000
        waiting = np.unique(fixes[:, ~final], axis=1)
        group, sim, time = np.unique(fixes[:, final][[0, 2, 1]], axis=1)[[0, 2, 1]]

        alerts = []
        found, starts = np.unique(group, return_index=True)
        for one, lo, hi in zip(found.tolist(), starts, [*starts[1:], len(group)]):
            alerts += watch_group(one, known.setdefault(one, {}), sim[lo:hi], time[lo:hi])
        rows = [(one, sim, *seen) for one, sims in known.items() for sim, seen in sims.items()]
        columns = [list(c) for c in zip(*rows)] if rows else [[]] * 4
        state.update((*columns, *waiting.tolist()))
        if waiting.size:
            state.setTimeoutTimestamp(int(waiting[2].min()) // 1000 + 1)
        if alerts:
            told = pd.DataFrame(alerts, columns=["group_id", "accessid", "last_fix", "alert_time", "mate_accessid"])
            for column in ("last_fix", "alert_time"):
                told[column] = pd.to_datetime(told[column], unit="us")
            yield told

    return (
        fixes.select("group_id", "accessid", "gpsrecord_timestamp")
        .withColumn("_part", F.pmod(F.xxhash64("group_id"), F.lit(PARTS)))
        .groupBy("_part")
        .applyInPandasWithState(watch_groups, ALERT_DDL, STATE_DDL, "append", "EventTimeTimeout")
    )
