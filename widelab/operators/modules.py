"""Groups of features that rise and fall together.

Correlations of all pairs of features are sums over samples of products of
scaled values.  Features are cut into strips; for each pair of strips, tasks read
their share of the samples where it is stored and pass on one matrix of sums, so
samples are not shuffled for it.  Neither samples nor pairs of features ever
gather in one place: of each pair of strips only the number of links and the
groups that these links form go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelab import session as wsession

#: Features per strip: a task holds the square of it in double precision (8 MB).
STRIP = 1024
#: Samples whose products one task sums.
SHARE = 1 << 14
#: Samples that it multiplies at once.
SAMPLES_AT_ONCE = 1024


def scaled_strips(cells: DataFrame, strip: int = STRIP) -> tuple[DataFrame, list[str]]:
    """(col_pos, strips) with each feature centred and of length one over all samples, and the names in order.

    ``cells`` (col_pos, feature, value) has every feature for every sample, and no constant one.
    """
    moments = cells.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"),
                                           F.count(F.lit(1)).alias("n")).toPandas().sort_values("feature")  # one row a feature
    names = moments["feature"].tolist()
    moments["place"] = range(len(names))
    known = F.broadcast(cells.sparkSession.createDataFrame(moments, "feature string, mean double, sd double, n long, place int"))
    scaled = (F.col("value") - F.col("mean")) / (F.col("sd") * F.sqrt("n"))
    entry = F.struct("place", scaled.alias("v"))
    samples = cells.join(known, "feature").groupBy("col_pos").agg(F.array_sort(F.collect_list(entry))["v"].alias("values"))
    strips = F.array(*[F.slice("values", start + 1, strip) for start in range(0, max(len(names), 1), strip)])
    return samples.select("col_pos", strips.alias("strips")), names


def _sums_of_products(samples: DataFrame, one: int, other: int) -> DataFrame:
    """Each task's sums of products for a pair of strips; one row per feature of the first."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = None
        for rows in batches:
            for start in range(0, len(rows), SAMPLES_AT_ONCE):
                part = rows.iloc[start:start + SAMPLES_AT_ONCE]
                products = np.stack(part["left"].to_numpy()).T @ np.stack(part["right"].to_numpy())
                sums = products if sums is None else sums + products
        if sums is not None:
            yield pd.DataFrame({"one": one, "other": other, "place": range(len(sums)), "products": list(sums)})

    pair = samples.select(F.get("strips", F.lit(one)).alias("left"), F.get("strips", F.lit(other)).alias("right"))
    return pair.mapInPandas(add, "one int, other int, place int, products array<double>")


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first member of each feature's group, given a symmetric table of links."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start]) if first[start] < 0 else np.array([], dtype=int)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def _links(limit: float, strip: int):
    """For one pair of strips: each feature's links, and the first feature that it reaches by them."""

    def find(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, other = key
        table = None
        for rows in batches:  # one row per feature and share of the samples
            products = np.stack(rows["products"].to_numpy())
            table = np.zeros((strip, products.shape[1])) if table is None else table
            np.add.at(table, rows["place"].to_numpy(), products)
        linked = np.abs(table) >= limit
        places = [one * strip + np.arange(strip)]
        if one == other:
            linked = np.pad(linked, ((0, 0), (0, strip - linked.shape[1])))
            np.fill_diagonal(linked, False)
        else:
            width = linked.shape[1]
            linked = np.block([[np.zeros((strip, strip), bool), linked], [linked.T, np.zeros((width, width), bool)]])
            places.append(other * strip + np.arange(width))
        places = np.concatenate(places)
        yield pd.DataFrame({"place": places, "first": places[_groups(linked)], "n_links": linked.sum(axis=1)})

    return find


def _joined(pairs: list[tuple[int, int]], n: int) -> list[int]:
    """The first place that each of ``n`` places reaches through ``pairs``."""
    first = list(range(n))

    def root(i: int) -> int:
        while first[i] != i:
            first[i] = first[first[i]]
            i = first[i]
        return i

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        first[b] = a
    return [root(i) for i in range(n)]


def correlated_modules(cells: DataFrame, limit: float = 0.7, strip: int = STRIP, share: int = SHARE) -> DataFrame:
    """Modules of features linked by an absolute Pearson correlation of at least ``limit``, directly or through others.

    ``cells`` as in ``scaled_strips``.  Columns: feature, n_links, module (its
    first feature by name) and module_size; a feature without links is a module.
    """
    spark = cells.sparkSession
    strips, names = scaled_strips(cells, strip)
    n_strips = max(1, -(-len(names) // strip))
    path = wsession.scratch_path(spark, "strips")
    strips.write.parquet(path)
    samples = spark.read.parquet(path)
    samples = samples.coalesce(max(1, -(-samples.count() // share)))
    sums = reduce(DataFrame.unionByName, [_sums_of_products(samples, i, j) for i in range(n_strips) for j in range(i, n_strips)])
    path = wsession.scratch_path(spark, "links")
    sums.groupBy("one", "other").applyInPandas(_links(limit, strip), "place int, first int, n_links long").write.parquet(path)
    links = spark.read.parquet(path).where(F.col("place") < len(names))
    # At most one row per feature and pair of strips; the features of a matrix are bounded.
    joins = [tuple(r) for r in links.where("place != first").select("place", "first").distinct().collect()]
    modules = pd.DataFrame({"place": range(len(names)), "feature": names, "module": [names[i] for i in _joined(joins, len(names))]})
    modules["module_size"] = modules.groupby("module")["module"].transform("size")
    counts = links.groupBy("place").agg(F.sum("n_links").alias("n_links"))
    return (spark.createDataFrame(modules, "place int, feature string, module string, module_size long").join(counts, "place")
            .select("feature", "n_links", "module", "module_size"))
