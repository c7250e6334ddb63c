"""Line totals of odd prices."""

from decimal import Decimal

from tillroll.functions.money import line_total


def test_line_totals_of_all_prices(spark):
    rows = [(2.5, 2), (1e15, 3), (-1e15, 1), (float("nan"), 1), (float("inf"), 1), (1e300, 1), (None, 1), (1.0, None), (1e23, 2**62)]
    got = [r[0] for r in spark.createDataFrame(rows, "UnitPrice double, Quantity long").select(line_total()).collect()]
    assert got == [Decimal("5"), Decimal(3 * 10**15), Decimal(-(10**15)), *[None] * 6]
