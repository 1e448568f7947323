"""Rule-driven alerting on building telemetry, built on Spark DataFrames.

Sensors publish JSON temperature and humidity readings on one readings topic
per site; this package decodes them, averages them over sliding event-time
windows, checks averages and single readings against a table of threshold
rules, routes the resulting alerts to topics or tables and keeps monitoring
views over the four topics of a site.  Every operator is a DataFrame to
DataFrame function, so the same logic serves landed tables and live streams.
"""

from thermowatch.session import build_session, ensure_utc

__all__ = ["build_session", "ensure_utc"]
