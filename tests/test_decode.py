"""Decoding of reading and alert payloads, including malformed messages.

The payloads below are made up for the tests.
"""

import datetime as dt

from builders import messages
from thermowatch.operators.decode import decode_reading_alerts, decode_readings, decode_window_alerts

UTC = dt.timezone.utc


def _one(spark, value, **kw):
    return decode_readings(messages(spark, [value])).collect()[0]


def test_valid_reading(spark):
    r = _one(spark, b'{"sensor_id": 7, "ts": "2026-03-02T10:15:30.123+00:00", "temperature": 21.5, "humidity": 40}')
    assert (r.sensor_id, r.temperature, r.humidity, r.corrupt) == (7, 21.5, 40.0, False)
    assert r.event_time == dt.datetime(2026, 3, 2, 10, 15, 30, 123000)


def test_extra_fields_and_key_order_are_ignored(spark):
    r = _one(spark, '{"note": "caf\u00e9 \u0416 \u6f22 {\\"ts\\": 1}", "humidity": 50.5, "fw": "1.2",'
                    ' "ts": "2026-03-02T10:15:30.123Z", "sensor_id": 3, "battery": 80}'.encode())
    assert (r.sensor_id, r.humidity, r.ts, r.corrupt) == (3, 50.5, "2026-03-02T10:15:30.123Z", False)


def test_missing_and_null_fields_are_null_not_corrupt(spark):
    r = _one(spark, b'{"sensor_id": null, "temperature": 30}')
    assert (r.sensor_id, r.ts, r.temperature, r.humidity, r.corrupt) == (None, None, 30.0, None, False)


def test_wrong_types_null_the_field_and_mark_corrupt(spark):
    r = _one(spark, b'{"sensor_id": "7", "ts": 1772410000123, "temperature": "30.5", "humidity": 55.0}')
    assert (r.sensor_id, r.ts, r.temperature, r.humidity, r.corrupt) == (None, None, None, 55.0, True)
    r = _one(spark, b'{"sensor_id": 7.0, "temperature": "hot", "humidity": ""}')
    assert (r.sensor_id, r.temperature, r.humidity, r.corrupt) == (None, None, None, True)
    r = _one(spark, b'{"sensor_id": 99999999999}')
    assert (r.sensor_id, r.corrupt) == (None, True)


def test_nan_and_infinity_are_null_without_corrupt(spark):
    r = _one(spark, b'{"sensor_id": 1, "temperature": NaN, "humidity": Infinity}')
    assert (r.temperature, r.humidity, r.corrupt) == (None, None, False)
    r = _one(spark, b'{"sensor_id": 1, "temperature": -Infinity, "humidity": 1e400}')
    assert (r.temperature, r.humidity, r.corrupt) == (None, None, False)


def test_not_one_object_is_all_null_and_corrupt(spark):
    bad = [b"{oops", b"[1]", b"", b"   ", b"null", b'"x"', b"12", b"sensor_id=3;temp=38.4",
           b"{'sensor_id': 1}", b'{"sensor_id": 1}{"sensor_id": 2}', b'{"sensor_id": 1} trailing',
           b'{"sensor_id": 1},{"sensor_id": 2}', b'\xff\xfe\x00{"sensor_id": 1}',
           b'{"sensor_id": 1, "note": "\xff"}', b'{"sensor_id": 1}]} trailing', b'{"sensor_id": 1}]}{"x": 2}']
    rows = decode_readings(messages(spark, bad)).orderBy("offset").collect()
    for raw, r in zip(bad, rows):
        assert (r.sensor_id, r.ts, r.temperature, r.humidity, r.corrupt) == (None, None, None, None, True), raw


def test_tombstone_is_null_not_corrupt(spark):
    r = _one(spark, None)
    assert (r.sensor_id, r.corrupt, r.event_time) == (None, False, None)


def test_keys_are_case_sensitive(spark):
    r = _one(spark, b'{"Sensor_ID": 4, "TEMPERATURE": 3}')
    assert (r.sensor_id, r.temperature, r.corrupt) == (None, None, False)


def test_event_time_parsing(spark):
    cases = {
        "2026-03-02T00:00:07.123+00:00": dt.datetime(2026, 3, 2, 0, 0, 7, 123000),
        "2026-03-02T00:00:07.123Z": dt.datetime(2026, 3, 2, 0, 0, 7, 123000),
        "2026-03-02T03:00:07.123+03:00": dt.datetime(2026, 3, 2, 0, 0, 7, 123000),
        "2026-03-01T19:00:07.123-05:00": dt.datetime(2026, 3, 2, 0, 0, 7, 123000),
        "2026-03-02T00:00:07.1Z": dt.datetime(2026, 3, 2, 0, 0, 7, 100000),
        "2026-03-02T00:00:07.12Z": dt.datetime(2026, 3, 2, 0, 0, 7, 120000),
        "2026-03-02T00:00:07Z": None,
        "2026-03-02T00:00:07.123456Z": None,
        "2026-03-02T00:00:07.1234Z": None,
        "2026-03-02T00:00:07.123": None,
        " 2026-03-02T00:00:07.123Z": None,
        "2026-03-02T00:00:07.123Z ": None,
        "2026-02-30T00:00:07.123Z": None,
        "yesterday": None,
    }
    vals = [('{"sensor_id": 1, "ts": "%s"}' % ts).encode() for ts in cases]
    rows = decode_readings(messages(spark, vals)).orderBy("offset").collect()
    for (ts, want), r in zip(cases.items(), rows):
        assert r.event_time == want, ts


def test_reading_alert_decoding(spark):
    rows = [("campus_temperature_alerts", 0, 1, 1, b'{"sensor_id": 5, "ts": "x", "metric": "humidity", "value": 50.0,'
                                                   b' "threshold": "0.0-40.0", "code": "101", "message": "dry \\"\xc3\xa9\\""}'),
            ("campus_humidity_alerts", 0, 2, 2, b'{"sensor_id": 5, "metric": "humidity", "value": "50", "code": null}'),
            ("campus_humidity_alerts", 0, 3, 3, None),
            ("campus_alerts", 0, 4, 4, b'{"sensor_id": 9}'),
            ("annex_humidity_alerts", 0, 5, 5, b'{"sensor_id": 9}')]
    got = {r.offset: r for r in decode_reading_alerts(messages(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].metric, got[1].message, got[1].corrupt) == ("humidity", 'dry "\u00e9"', False)
    assert (got[2].value, got[2].code, got[2].corrupt) == (None, None, True)
    assert got[3].corrupt is False and got[3].sensor_id is None


def test_window_alert_decoding(spark):
    rows = [("campus_alerts", 0, 1, 1, b'{"window":{"start":"2026-03-02T00:13:00.000Z","end":"2026-03-02T00:14:00.000Z"},'
                                       b'"t_avg":3.5,"code":"201","message":"m","timestamp":"2026-03-02 00:14:36.415000"}'),
            ("campus_alerts", 0, 2, 2, b'{"window":"2026-03-02","t_avg":1}'),
            ("campus_alerts", 0, 3, 3, b'{"window":{"start":5,"end":"e"},"h_avg":2}')]
    got = {r.offset: r for r in decode_window_alerts(messages(spark, rows)).collect()}
    assert (got[1].window_start, got[1].h_avg, got[1].emitted, got[1].corrupt) == (
        "2026-03-02T00:13:00.000Z", None, "2026-03-02 00:14:36.415000", False)
    assert (got[2].window_start, got[2].t_avg, got[2].corrupt) == (None, 1.0, True)
    assert (got[3].window_start, got[3].window_end, got[3].h_avg, got[3].corrupt) == (None, "e", 2.0, True)
