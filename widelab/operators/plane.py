"""Exact nearest neighbours of points in the plane, with a grid that coarsens where points are sparse.

Cells start so small that none is crowded.  A point looks through its own cell
and the eight around it; its neighbours are final once the last is nearer than a
cell's side, as nothing outside can be nearer still.  The others try again on a
grid four times as wide.  Of points at one spot only the first few can be
anyone's neighbours, so copies cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widelab import session as wsession

CROWD = 64
WIDER = 4


def _stored(df: DataFrame) -> DataFrame:
    path = wsession.scratch_path(df.sparkSession, "plane")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nearest_in_plane(points: DataFrame, k: int) -> DataFrame:
    """(col_pos, neighbor) for the ``k`` nearest others of each point (col_pos, x, y); equal distances by col_pos.

    With fewer than ``k`` other points all are neighbours; coordinates are finite.
    """
    points = _stored(points.select("col_pos", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")))
    n, left, right, low, high = points.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    k = min(k, n - 1)
    if k < 1:
        return points.select("col_pos", F.col("col_pos").alias("neighbor")).limit(0)
    extent = max(right - left, high - low) or 1.0
    at_spot = Window.partitionBy("x", "y").orderBy("col_pos")
    spots = _stored(points.withColumn("copy", F.row_number().over(at_spot)).where(F.col("copy") <= k + 1).drop("copy"))
    cell = lambda c, least, side: F.floor((F.col(c) - least) / side)
    side = extent / max(1.0, n**0.5)
    crowded = lambda side: (spots.select("x", "y").distinct().groupBy(cell("x", left, side), cell("y", low, side)).count()
                            .agg(F.max("count")).first()[0] > CROWD)
    while side > extent * 1e-12 and crowded(side):
        side /= WIDER
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    by_distance = Window.partitionBy("col_pos").orderBy("distance", "neighbor")
    waiting, found = points, []
    while True:
        cells = spots.select(F.col("col_pos").alias("neighbor"), F.col("x").alias("nx"), F.col("y").alias("ny"),
                             cell("x", left, side).alias("cx"), cell("y", low, side).alias("cy"))
        looks = (waiting.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
                 .select("col_pos", "x", "y", (cell("x", left, side) + F.col("dx")).alias("cx"), (cell("y", low, side) + F.col("dy")).alias("cy")))
        near = (looks.join(cells, ["cx", "cy"]).where("col_pos != neighbor")
                .select("col_pos", "neighbor", F.hypot(F.col("x") - F.col("nx"), F.col("y") - F.col("ny")).alias("distance"))
                .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k))
        near = _stored(near.groupBy("col_pos").agg(F.collect_list("neighbor").alias("neighbors"), F.max("distance").alias("last")))
        final = near.where((F.size("neighbors") == k) & (F.col("last") < side) | F.lit(side > extent))
        found.append(final.select("col_pos", F.explode("neighbors").alias("neighbor")))
        waiting = _stored(waiting.join(final, "col_pos", "left_anti"))
        if waiting.isEmpty():
            break
        side *= WIDER
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
