"""Landing delivered CSV bodies: parsing, rejection, copies and numbering."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from golden import FILE_A, HEADER, drops
from paystar.operators import landing as L
from paystar.sources.tables import read_table

T0 = dt.datetime(2025, 3, 1)


def _outcomes(spark, files, mark=0):
    return {(r.file_name, r.modified_at): r for r in L.file_outcomes(drops(spark, *files), None, mark).collect()}


def test_fields_quotes_and_empties(spark):
    # made-up record with a quoted comma, a quoted empty field, an unquoted empty field and CRLF
    line = '2020,"AGENCY, WEST",DOE,ANN,,01/02/2003,"",CLERK,ACTIVE,"$1,000.00",per Annum,1820,"say ""hi""",0,,$0.00'
    body = HEADER + "\r\n" + line + "\r\n"
    df = drops(spark, ("a.csv", T0, body))
    out = _outcomes(spark, [("a.csv", T0, body)])
    assert out[("a.csv", T0)].outcome == "landed"
    rec = L.landed_records(df, L.file_outcomes(df, None, 0), T0).first()
    assert rec["raw_id"] == 1
    assert rec["agency_name"] == "AGENCY, WEST"
    assert rec["mid_init"] is None
    assert rec["work_location_boro"] == ""
    assert rec["regular_gross_paid"] == 'say "hi"'
    assert rec["total_other_pay"] == "$0.00"


def test_leading_and_trailing_empty_fields(spark):
    line = ",A,B,C,D,E,F,G,H,I,J,K,L,M,N,"
    body = HEADER + "\n" + line + "\n"
    df = drops(spark, ("e.csv", T0, body))
    rec = L.landed_records(df, L.file_outcomes(df, None, 0), T0).first()
    assert rec["fiscal_year"] is None and rec["total_other_pay"] is None and rec["agency_name"] == "A"


def test_wrong_field_count_rejects_the_file(spark):
    good = FILE_A[2].split("\n")[1]
    body = "\n".join([HEADER, good, good + ",EXTRA", ",".join(good.split(",")[:5])]) + "\n"
    files = [("bad.csv", T0, body)]
    out = _outcomes(spark, files)
    assert out[("bad.csv", T0)].outcome == "rejected"
    assert out[("bad.csv", T0)].rows_inserted == 0
    rejects = sorted((r.line_no, r.field_count) for r in L.rejected_lines(drops(spark, *files)).collect())
    assert rejects[0] == (3, 17)
    assert rejects[1][0] == 4


def test_copies_changed_bodies_and_header_only(spark):
    a_name, _, a_body = FILE_A
    files = [
        (a_name, T0, a_body),
        ("copy.csv", T0 + dt.timedelta(hours=1), a_body),
        (a_name, T0 + dt.timedelta(hours=2), a_body.replace("OFFICER", "SERGEANT")),
        ("empty.csv", T0 + dt.timedelta(hours=3), HEADER.upper() + "\n"),
    ]
    out = _outcomes(spark, files, mark=100)
    first = out[(a_name, T0)]
    assert (first.outcome, first.rows_inserted, first.raw_mark) == ("landed", 14, 114)
    assert out[("copy.csv", T0 + dt.timedelta(hours=1))].outcome == "skipped"
    changed = out[(a_name, T0 + dt.timedelta(hours=2))]
    assert (changed.outcome, changed.first_raw_id, changed.raw_mark) == ("landed", 114, 128)
    empty = out[("empty.csv", T0 + dt.timedelta(hours=3))]
    assert (empty.outcome, empty.rows_inserted, empty.raw_mark) == ("landed", 0, 128)


def test_ledger_hash_skips_later_runs(spark):
    df = drops(spark, FILE_A)
    ledger = L.ledger_rows(L.file_outcomes(df, None, 0), T0)
    again = L.file_outcomes(df, ledger, 14).first()
    assert again.outcome == "skipped"
    row = ledger.first()
    import hashlib

    assert row.file_hash == hashlib.md5(FILE_A[2].encode("utf-8")).hexdigest()
    assert row.row_count == 14


def test_parser_matches_python_csv_on_deliveries(spark, sf001):
    """Brute force: every line of every delivery, parsed by Python's csv module."""
    table = read_table(spark, sf001, "payroll_drops")
    parsed = L.parsed_lines(table).select(
        "file_name", "modified_at", "line_no", "field_count", F.transform("_tokens", L.unquote).alias("vals")
    )
    got = {(r.file_name, r.modified_at, r.line_no): (r.field_count, r.vals) for r in parsed.collect()}
    n = 0
    for r in table.collect():
        lines = r.body.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for i, line in enumerate(lines):
            line = line[:-1] if line.endswith("\r") else line
            expected = next(csv.reader(io.StringIO(line))) if line else [""]
            count, vals = got[(r.file_name, r.modified_at, i + 1)]
            assert count == len(expected)
            assert [v if v is not None else "" for v in vals] == expected
            n += 1
    assert n == len(got) > 0
    assert os.path.basename(sf001) == "sf0.01"


def _parsed(spark, line):
    import datetime as dt

    from golden import drops
    from paystar.operators.landing import parsed_lines, unquote

    rows = parsed_lines(drops(spark, ("f.csv", dt.datetime(2025, 1, 1), "header\n" + line + "\n"))).where("line_no = 2")
    row = rows.selectExpr("field_count", "_tokens").select("field_count", F.transform("_tokens", unquote)).first()
    return row[0], row[1]


def test_quotes_inside_a_field_lose_no_text(spark):
    assert _parsed(spark, '"AB"C,x') == (2, ["ABC", "x"])
    assert _parsed(spark, 'a"b,c"d,"say ""hi""","",') == (4, ["ab,cd", 'say "hi"', "", None])
    assert _parsed(spark, '"""",""""""') == (2, ['"', '""'])


def test_unclosed_quote_is_reported(spark):
    assert _parsed(spark, '"ABC,x,y')[0] == 0
    assert _parsed(spark, 'x,y"')[0] == 0


def test_very_long_quoted_field(spark):
    long = "a,b " * 250_000
    assert _parsed(spark, f'1,"{long}",2') == (3, ["1", long, "2"])


def test_a_body_is_hashed_once_and_not_for_each_line(spark, capsys):
    L.split_lines(drops(spark, ("a.csv", dt.datetime(2025, 1, 1), "header\nline\n"))).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate posexplode") < plan.index("md5(")  # inputs are printed below what reads them
