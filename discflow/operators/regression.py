"""Least squares on several predictors from covariances.

Counts, means and covariances are all that a fit needs. Spark merges them from
partial aggregates, so the rows are read once and never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A predictor counts as determined by the others if they leave less than this share of its variance.
LEAST_OWN_SHARE = 1e-12


def least_squares(rows: DataFrame, targets: Sequence[str], predictors: Sequence[str]) -> DataFrame:
    """One row per target and term ('intercept' or a predictor): estimate, its
    classical standard error, and n.

    Rows with a null in any of the columns are left out. Without more rows than
    terms, or with a predictor that is constant or determined by the others,
    there is no result.
    """
    columns = [*predictors, *targets]
    whole = rows.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).dropna()
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    moments = whole.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(f"c{i}") for i in range(len(columns))]).alias("mean"),
                        F.array(*[F.covar_pop(f"c{i}", f"c{j}") for i, j in pairs]).alias("covariance"))
    terms = len(predictors)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            if row.n <= terms + 1:
                continue
            shared = np.zeros((len(columns), len(columns)))
            for (i, j), value in zip(pairs, row.covariance):
                shared[i, j] = shared[j, i] = value
            spread = np.sqrt(np.diag(shared)[:terms])
            if not (spread > 0).all():
                continue
            alike = shared[:terms, :terms] / np.outer(spread, spread)
            if np.linalg.eigvalsh(alike)[0] < LEAST_OWN_SHARE:
                continue
            inverse = np.linalg.inv(alike) / np.outer(spread, spread)
            middle = row.mean[:terms]
            for k, target in enumerate(targets, terms):
                slopes = inverse @ shared[:terms, k]
                left = max(shared[k, k] - slopes @ shared[:terms, k], 0) * row.n / (row.n - terms - 1)
                errors = np.sqrt(left * np.array([1 + middle @ inverse @ middle, *np.diag(inverse)]) / row.n)
                yield pd.DataFrame({"target": target, "term": ["intercept", *predictors],
                                    "estimate": [row.mean[k] - slopes @ middle, *slopes], "std_error": errors, "n": row.n})

    return moments.mapInPandas(solve, "target string, term string, estimate double, std_error double, n long")
