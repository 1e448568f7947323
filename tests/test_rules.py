"""Loading the rule sheet strictly, leniently and with the manual fallback."""

import os

from thermowatch.sources.rules import (SHEET_SCHEMA, read_rule_sheet, rejected_rules, rules_fallback,
                                       rules_scan, rules_scan_lenient)

SHEET = [
    ("1", "0", "40", "-999", "-999", "101", "Humidify the hall"),
    ("2", " 15 ", None, "", "   ", "102", "padded, \"quoted\""),
    ("3", "abc", "80", "-999.0", "-999", "103", "bad bound"),
    (None, None, None, "18", "26", "104", "no id"),
    ("5", "-999", "-999", "-999", "-999", None, "  "),
    ("5", "-999", "-999", "-999", "-999", None, "  "),
    ("x7", "1", "2", "3", "4", "107", "bad id"),
]


def sheet(spark, rows=SHEET):
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def test_strict_scan_marks_unusable_bounds_null(spark):
    got = [tuple(r) for r in rules_scan(sheet(spark)).collect()]
    assert got == [
        (1, 0.0, 40.0, None, None, "101", "Humidify the hall"),
        (2, 15.0, None, None, None, "102", 'padded, "quoted"'),
        (3, None, 80.0, None, None, "103", "bad bound"),
        (None, None, None, 18.0, 26.0, "104", "no id"),
        (5, None, None, None, None, None, "  "),
        (5, None, None, None, None, None, "  "),
        (None, 1.0, 2.0, 3.0, 4.0, "107", "bad id"),
    ]


def test_lenient_scan_defaults_blanks_and_skips_bad_rows(spark):
    got = [tuple(r) for r in rules_scan_lenient(sheet(spark)).collect()]
    assert got == [
        (1, 0.0, 40.0, -999.0, -999.0, "101", "Humidify the hall"),
        (0, -999.0, -999.0, 18.0, 26.0, "104", "no id"),
        (5, -999.0, -999.0, -999.0, -999.0, "", "  "),
        (5, -999.0, -999.0, -999.0, -999.0, "", "  "),
    ]
    skipped = sorted(r.id for r in rejected_rules(sheet(spark)).collect())
    assert skipped == ["2", "3", "x7"]


def test_fallback_only_when_nothing_loads(spark):
    rules = rules_fallback(rules_scan_lenient(sheet(spark, [SHEET[2]])), 40.0, 20.0, 80.0, report=False)
    assert [tuple(r) for r in rules.collect()] == [(0, 20.0, 80.0, 40.0, 9999.0, "manual", "Manual threshold alert")]
    kept = rules_fallback(rules_scan_lenient(sheet(spark)), report=False)
    assert kept.count() == 4


def test_missing_sheet_reads_empty_when_allowed(spark, scratch):
    missing = os.path.join(scratch, "nope.csv")
    assert read_rule_sheet(spark, missing, missing_ok=True).count() == 0
    try:
        read_rule_sheet(spark, missing)
        raise AssertionError("expected a missing sheet to fail")
    except FileNotFoundError:
        pass


def test_csv_sheet_by_header_name(spark, scratch):
    path = os.path.join(scratch, "rules.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("code,id,humidity_min,humidity_max,temperature_min,temperature_max,message\n")
        f.write('101,1,0,40,-999,-999,"Humidify the hall, please"\n')
    got = [tuple(r) for r in rules_scan(read_rule_sheet(spark, path)).collect()]
    assert got == [(1, 0.0, 40.0, None, None, "101", "Humidify the hall, please")]
