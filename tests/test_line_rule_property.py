"""The Spark line check agrees with a direct statement of the rule on
generated lines: valid and broken integers, signs, zeros, huge values,
spaces, quotes, tabs, carriage returns, other digits, too few and extra
fields. All lines are made up for the test."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tollway.plans import ingest

LIMITS = [2**63 - 1] * 2 + [2**31 - 1] * 6
INTEGER = re.compile(r"[+-]?[0-9]+")


def expected(line: str):
    """(reason, field_index) by the rule, or None when well formed."""
    fields = line.split(",")
    if len(fields) < 8:
        return ("too_few_fields", None)
    for i, (f, limit) in enumerate(zip(fields[:8], LIMITS), start=1):
        if not (f.isascii() and INTEGER.fullmatch(f)):
            return ("not_an_integer", i)
        if not -limit - 1 <= int(f) <= limit:
            return ("out_of_range", i)
    return None


good_int = st.integers(min_value=-(2**31), max_value=2**31 - 1).map(str)
field = st.one_of(
    good_int,
    good_int.map(lambda s: "+" + s.lstrip("-")),
    good_int.map(lambda s: "000" + s.lstrip("-")),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.sampled_from(["", " 1", "1 ", '"7"', "1.5", "x", "NaN", "null", "１２", "7\r", "\t3", "+", "-", "++1", "0x1F"]),
)
line = st.one_of(
    st.lists(field, min_size=8, max_size=8).map(",".join),
    st.lists(field, min_size=0, max_size=11).map(",".join),
    st.lists(field, min_size=8, max_size=9).map(";".join),
    st.text(alphabet="0123456789,+- x\r\t", max_size=40),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_line_rule(spark, texts):
    rows = [("collector-0001/reports-000.csv", i + 1, t, dt.datetime(2026, 3, 2, 5)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, line string, landed_at timestamp")
    bad = {r["line_no"]: (r["reason"], r["field_index"]) for r in ingest.quarantine_malformed_lines(df).collect()}
    good = {r["line_no"]: r for r in ingest.ingest_report_lines(df).collect()}
    for i, t in enumerate(texts, start=1):
        want = expected(t)
        if want is None:
            assert i in good and i not in bad, repr(t)
            parts = t.split(",")
            assert good[i]["time"] == int(parts[0]) and good[i]["pos"] == int(parts[7]), repr(t)
        else:
            assert bad.get(i) == want, repr(t)
