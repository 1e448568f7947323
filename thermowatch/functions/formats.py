"""Time parsing and text formatting used by payloads and monitoring views.

All formatting assumes a UTC session time zone (see ``session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of a reading's ``ts``: seconds, a dot, one to three fraction
# digits, then ``Z`` or a ``+HH:MM``/``-HH:MM`` offset.
WIRE_TS_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}(Z|[+-]\d{2}:\d{2})$"
WIRE_TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# Window bounds in window-alert payloads, e.g. 2026-03-02T10:15:30.000Z.
WINDOW_BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Reading timestamps written by the replay producer, e.g. ...30.123+00:00.
READING_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'+00:00'"
# Emission stamp of window alerts, e.g. 2026-03-02 10:16:05.524000.
EMISSION_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Separator of the window label in monitoring views (a right arrow).
WINDOW_LABEL_SEPARATOR = " → "


def parse_event_time(ts: Column) -> Column:
    """Wire ``ts`` text to a UTC instant, null unless it matches the wire format.

    The regular expression gates the parser: the pattern alone would accept
    surrounding text variants the wire format does not allow.  Any offset is
    applied, so ``Z``, ``+00:00`` and local offsets of one instant agree.
    """
    return F.when(ts.rlike(WIRE_TS_REGEX),
                  F.try_to_timestamp(ts, F.lit(WIRE_TS_PATTERN)))


def format_window_bound(ts: Column) -> Column:
    return F.date_format(ts, WINDOW_BOUND_FORMAT)


def format_reading_ts(ts: Column) -> Column:
    return F.date_format(ts, READING_TS_FORMAT)


def format_emission(ts: Column) -> Column:
    return F.date_format(ts, EMISSION_FORMAT)


def shortest_decimal(x: Column) -> Column:
    """Shortest decimal text of a double that reads back to it, with a fraction digit.

    Plain notation is kept for large and small magnitudes: ``10000000.0``
    rather than ``1.0E7``.
    """
    text = x.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.replace(F.regexp_extract(text, r"([0-9.]+)E", 1), F.lit("."), F.lit("")), "0+$", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    fraction = F.substr(whole, power + 2)
    large = F.concat(F.substr(whole, F.lit(1), power + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def threshold_label(lo: Column, hi: Column) -> Column:
    """``{min}-{max}`` label of a band, e.g. ``-300.0-30.0``."""
    return F.concat(shortest_decimal(lo), F.lit("-"), shortest_decimal(hi))


def display_ts(ts: Column) -> Column:
    """Second-precision display text: ``T`` becomes a space, cut to 19 characters.

    The offset is cut, not applied, so the text shows the sensor's wall clock.
    """
    return F.substring(F.translate(ts, "T", " "), 1, 19)


def window_label(start: Column, end: Column) -> Column:
    """``start → end``; null when either bound is null."""
    return F.concat(start, F.lit(WINDOW_LABEL_SEPARATOR), end)


def round2(x: Column) -> Column:
    """Two decimals, half away from zero, after rounding to six decimals.

    The six-decimal step absorbs binary noise such as 2.67499999 for 2.675.
    """
    return F.round(F.round(x, 6), 2)
