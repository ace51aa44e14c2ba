"""Least-squares predictions fitted with one aggregation."""

from __future__ import annotations

from functools import reduce

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fitted(rows: DataFrame, features: list[str], target: str) -> Column | None:
    """The linear function of ``features`` closest to ``target`` over ``rows``.

    Only means and covariances leave the executors. Features that are constant
    or follow from others get the smallest coefficients that fit; without
    rows there is no function.
    """
    value = lambda name: F.col(name).cast("double")
    names = [*features, target]
    found = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.avg(value(name)).alias(name) for name in names],
                     *[F.covar_pop(value(a), value(b)).alias(f"{a} {b}") for a in features for b in names]).first()
    if not found["rows"]:
        return None
    products = np.array([[found[f"{a} {b}"] for b in names] for a in features])
    slopes = np.linalg.pinv(products[:, :-1], rcond=1e-10, hermitian=True) @ products[:, -1]
    level = found[target] - sum(slope * found[name] for slope, name in zip(slopes, features))
    return reduce(lambda a, b: a + b, [float(slope) * value(name) for slope, name in zip(slopes, features)], F.lit(float(level)))
