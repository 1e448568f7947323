"""Breaches of the rules for which no alert was published in time: a watch on the alerting itself.

Works on tables and on streams.  On streams both inputs carry a watermark on their
arrival.  What a micro-batch decides leaves it at once; only breaches whose time isn't
up and alerts that may answer a later breach wait in state, so the state follows the
last minutes of traffic and not the length of the topics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from thermowatch.operators.alerts import reading_bands, reading_breach, sized_broadcast, unpivot_metrics
from thermowatch.operators.windows import _seconds

#: What a published alert repeats of its breach.
ALERT_CONTENT = ["topic", "sensor_id", "ts", "metric", "value", "threshold", "code", "message"]
BREACH_COLUMNS = ["topic", "partition", "offset", "arrival", *ALERT_CONTENT[1:]]
BREACH_SCHEMA = ("topic string, partition int, offset long, arrival timestamp, sensor_id int, ts string, metric string, "
                 "value double, threshold string, code string, message string")
#: Groups that breaches and alerts are dealt to by content.  Fixed, as running jobs keep state per group.
GROUPS = 1024


def reading_breaches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Reading alerts of every site with position and arrival of their reading; ``readings`` have ``prefix``."""
    values = unpivot_metrics(readings, ("prefix", "partition", "offset", "arrival", "sensor_id", "ts"))
    found = values.join(sized_broadcast(reading_bands(rules)), "metric").where(
        reading_breach(F.col("value"), F.col("lo"), F.col("hi")))
    return found.withColumn("topic", F.concat("prefix", F.lit("_"), "metric", F.lit("_alerts"))).select(*BREACH_COLUMNS)


def _answered(rows: pd.DataFrame, within_us: int) -> np.ndarray:
    """For each row, whether an alert of the same content arrives at the same time or up to ``within_us`` later."""
    order = np.lexsort((~rows["breach"], rows["at"], rows["content_check"], rows["content"]))
    breach, at, check, content = (rows[c].to_numpy()[order] for c in ("breach", "at", "content_check", "content"))
    # Position of the next alert from each row on; the last row stands in where none follows.
    last = len(rows) - 1
    following = np.minimum.accumulate(np.where(breach, last, np.arange(len(rows)))[::-1])[::-1]
    found = np.empty(len(rows), bool)
    found[order] = (~breach[following] & (content[following] == content) & (check[following] == check)
                    & (at[following] - at <= within_us))
    return found


def _settle(within_us: int, delay_us: int):
    """State function of a group: reports breaches whose time passed without an alert, keeps what is undecided."""
    def update(_, batches, state):
        held = [rows for rows in batches if len(rows)]
        if state.exists:
            held.append(pa.ipc.open_stream(state.get[0]).read_pandas())
        rows = pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
        # Arrivals seen here move the watermark after this micro-batch at least this far.
        passed = max(state.getCurrentWatermarkMs() * 1000, int(rows["at"].max()) // 1000 * 1000 - delay_us)
        at, breach = rows["at"].to_numpy(), rows["breach"].to_numpy(bool)
        missed, until = breach & ~_answered(rows, within_us), at + within_us * breach
        waiting = rows[(missed | ~breach) & (until >= passed)]
        if len(waiting):
            table = pa.Table.from_pandas(waiting, preserve_index=False)
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(buffer, table.schema) as stream:
                stream.write_table(table)
            state.update((buffer.getvalue().to_pybytes(),))
            state.setTimeoutTimestamp(int(until[waiting.index].min()) // 1000)
        elif state.exists:
            state.remove()
        over = missed & (until < passed)
        if over.any():
            yield rows.loc[over, BREACH_COLUMNS]
    return update


def _unpublished_live(breaches: DataFrame, alerts: DataFrame, within: str, delay: str) -> DataFrame:
    # Two 64-bit hashes stand for the content; they also tell which columns are null, which a hash alone skips.
    content = [*(F.col(c).isNull() for c in ALERT_CONTENT), *ALERT_CONTENT]
    keys = [F.xxhash64(*content).alias("content"), F.xxhash64(*reversed(content)).alias("content_check"),
            F.unix_micros("arrival").alias("at")]
    positions = {"partition": F.lit(0), "offset": F.lit(0).cast("long")}
    nothing = {c: F.lit(None).cast(breaches.schema[c].dataType) for c in ALERT_CONTENT}
    slim = alerts.select("arrival", *ALERT_CONTENT).select("arrival", *keys).withColumns({**positions, **nothing})
    rows = breaches.select(*BREACH_COLUMNS, *keys, F.lit(True).alias("breach")).unionByName(
        slim.withColumn("breach", F.lit(False)))
    return rows.withColumn("group", F.pmod("content", F.lit(GROUPS))).groupBy("group").applyInPandasWithState(
        _settle(_seconds(within) * 1_000_000, _seconds(delay) * 1_000_000), BREACH_SCHEMA, "waiting binary", "append",
        GroupStateTimeout.EventTimeTimeout)


def unpublished(breaches: DataFrame, published: DataFrame, within: str = "5 minutes", delay: str = "5 minutes") -> DataFrame:
    """Breaches that no alert of the same content follows within ``within`` of their reading's arrival, ends included.

    Null equals null in the content.  An alert may answer several breaches; repeated
    breaches give repeated rows, repeated alerts change nothing.  ``delay`` is that of
    the streams' watermarks; tables don't need it.
    """
    alerts = published.where("metric is not null")
    if breaches.isStreaming:
        return _unpublished_live(breaches, alerts, within, delay)
    alerts = alerts.select(
        F.col("arrival").alias("published_at"), *(F.col(c).alias(f"published_{c}") for c in ALERT_CONTENT))
    answered = F.col("published_at").between(F.col("arrival"), F.col("arrival") + F.expr(f"interval {within}"))
    for c in ALERT_CONTENT:
        answered &= F.col(c).eqNullSafe(F.col(f"published_{c}"))
    return breaches.join(alerts, answered, "left_outer").where("published_at is null").select(*BREACH_COLUMNS)
