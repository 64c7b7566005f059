"""Running totals split over tasks equal a plain windowed sum."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitecost.operators.running import running_total
from sitecost.testing import bag


def _rows(df):
    return bag(tuple(r) for r in df.collect())


def test_hot_group_spread_over_blocks_matches_the_window(spark):
    # Made-up rows: group "hot" holds a third of them; NULL values and a
    # group whose first values are NULL are included.
    data = []
    for i in range(300):
        data.append(("hot", i, None if i % 7 == 0 else Decimal(i % 13) - Decimal("2.5")))
    for g in range(60):
        for i in range(10):
            data.append((f"g{g}", i, None if (g == 3 and i < 4) or i % 5 == 4 else Decimal(g - i)))
    df = spark.createDataFrame(data, "grp string, seq int, v decimal(18,6)")
    got = running_total(df, ["grp"], "seq", "v", "total", width=16)
    w = Window.partitionBy("grp").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("total", F.sum("v").over(w))
    assert got.schema == want.schema
    assert _rows(got) == _rows(want)
    # Blocks of 16 cut the hot group into 19 and the others into one each.
    assert _rows(running_total(df, ["grp"], "seq", "v", "total", width=1)) == _rows(want)
    assert _rows(running_total(df, ["grp"], "seq", "v", "total", width=1000)) == _rows(want)


def test_every_value_null_gives_null(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, None)], "grp string, seq int, v decimal(18,6)")
    got = running_total(df, ["grp"], "seq", "v", "total", width=1)
    assert [r["total"] for r in got.orderBy("seq").collect()] == [None, None]
