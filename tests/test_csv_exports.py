"""CSV exports: mixed headers, null markers, quoting, header checks, quote repair."""

from __future__ import annotations

import gzip
import os

from tabtext.operators import cleaning as C
from tabtext.plans import csv_exports as X
from tabtext.sources.campaign_csv import read_campaign_exports
from tabtext.sources.files import read_csv_strings
from tests.compare import assert_same


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_null_marker_and_quoting(spark, scratch):
    _write(scratch, "a.csv", 'a,b,c\nfalse,False,\n"false","",x\nonly\n1,2,3,4\n"say ""hi"", ok",2,3\n')
    rows = [tuple(r) for r in read_csv_strings(spark, os.path.join(scratch, "a.csv")).collect()]
    assert rows == [
        (None, "False", None),
        (None, "", "x"),
        ("only", None, None),
        ("1", "2", "3"),
        ('say "hi", ok', "2", "3"),
    ]


def test_headers_are_matched_by_name_per_file(spark, scratch):
    _write(scratch, "x/one.csv", 'a,b,c\n1,"two\nlines",3\n4,5,6\n')
    _write(scratch, "y/two.csv", "c,a,extra\n7,8,9\n10\n")
    got = sorted(tuple(r) for r in read_campaign_exports(spark, scratch, ["a", "b", "c"]).collect())
    assert got == [
        ("x/one.csv", 1, "1", "two\nlines", "3"),
        ("x/one.csv", 2, "4", "5", "6"),
        ("y/two.csv", 1, "8", None, "7"),
        ("y/two.csv", 2, None, None, "10"),
    ]


def test_any_folder_and_file_name(spark, scratch):
    wide = ",".join(f"c{i}" for i in range(80))
    _write(scratch, "my data/x y+1.csv", f"{wide},b,a\n" + "0," * 80 + "2,1\n")
    _write(scratch, "my data/UP.CSV", "a,b\n3,4\n")
    with gzip.open(os.path.join(scratch, "my data", "packed.csv.gz"), "wt") as file:
        file.write("b,a\n6,5\n7,8\n")
    want = [("UP.CSV", 1, "3", "4"), ("packed.csv.gz", 1, "5", "6"), ("packed.csv.gz", 2, "8", "7"), ("x y+1.csv", 1, "1", "2")]
    folder = os.path.join(scratch, "my data")
    assert sorted(tuple(r) for r in read_campaign_exports(spark, folder, ["a", "b"]).collect()) == want
    below = [(f"my data/{r[0]}", *r[1:]) for r in want]
    assert sorted(tuple(r) for r in read_campaign_exports(spark, os.path.join(scratch, "my*"), ["a", "b"]).collect()) == below


def test_text_is_parsed_once(spark, scratch):
    _write(scratch, "in/one.csv", "a,b\n1,2\n")
    records = read_campaign_exports(spark, os.path.join(scratch, "in"), ["a", "b"], staging_path=os.path.join(scratch, "staged"))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "FileScan csv" not in plan and "FileScan parquet" in plan


def test_quoted_names_and_blank_first_lines(spark, scratch):
    _write(scratch, "a.csv", '\ufeff"a","b ""x"""\r\n1,2\r\n')
    _write(scratch, "b.csv", "\n\nb,a\n\n3,4\n")
    _write(scratch, "empty.csv", "")
    got = sorted(tuple(r) for r in read_campaign_exports(spark, scratch, ["a", 'b "x"']).collect())
    assert got == [("a.csv", 1, "1", "2"), ("b.csv", 1, "4", None)]


def test_header_check_matches_sql(spark, sf001):
    assert_same(X.csv_header_check(spark, sf001), sf001, X.CSV_HEADER_CHECK_SQL)


def test_repair_quotes_matches_sql_and_round_trips(spark, sf001):
    got = X.repair_csv_quotes(spark, sf001)
    assert_same(got, sf001, X.REPAIR_CSV_QUOTES_SQL)


def test_repaired_lines_csv_round_trip(spark, sf001, scratch):
    from tabtext.operators.csv_exports import repaired_quote_lines
    from tabtext.sources.files import read_table, write_csv

    repaired = repaired_quote_lines(read_table(spark, sf001, "campaign_csv_lines")).select("line", "replaced")
    out = write_csv(repaired, os.path.join(scratch, "out"))
    back = read_csv_strings(spark, out, header=False, null_value="\u0000", schema="line string, replaced string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, repaired.collect()))


def test_expected_columns_are_the_raw_columns():
    assert len(C.RAW_COLUMNS) == 14
