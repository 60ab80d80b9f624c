import pytest

from loomnet.plans import lines
from tests.oracle import assert_same_rows, duck


def test_fit_line_lineitem_matches_known_values(spark, sf001):
    rows = {r["epoch"]: r for r in lines.fit_line_lineitem(spark, sf001).collect()}
    assert sorted(rows) == list(range(20))
    assert rows[0]["w"] == pytest.approx(0.391940, abs=1e-6)
    assert rows[0]["b"] == pytest.approx(0.655725, abs=1e-6)
    assert rows[0]["loss"] == pytest.approx(0.472290, abs=1e-6)
    assert rows[19]["w"] == pytest.approx(0.595471, abs=1e-6)
    assert rows[19]["loss"] == pytest.approx(0.001935, abs=1e-6)
    losses = [rows[e]["loss"] for e in range(1, 20)]
    assert all(a >= b for a, b in zip(losses, losses[1:]))


def test_fit_line_lineitem_matches_sql(spark, sf01):
    got = lines.fit_line_lineitem(spark, sf01).toPandas()
    want = duck(lines.LINEITEM_LINE_CURVE_SQL, sf01, ["lineitem"])
    assert_same_rows(got, want, ["epoch"])
