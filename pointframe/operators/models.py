"""Lightweight models of measurements. Each fitted model is a plain DataFrame that can be saved and joined."""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    cos,
    count,
    lit,
    max_by,
    percentile_approx,
    pmod,
    regr_intercept,
    regr_slope,
    regr_sxy,
    sin,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pointframe.functions.time import DAY
from pointframe.functions.values import finite
from pointframe.plans.execution import create_local_dataframe
from pointframe.plans.joins import lookup_join
from pointframe.plans.scratch import materialize

_CENTRES_SCHEMA = "state int, centre array<double>"
# K-means caches a partition's rows as objects, many times their Parquet size, and scans them on every iteration.
_FIT_TASK_ROWS = 500_000

# Values more than this many interquartile ranges from their group's median are treated as outliers.
_OUTLIER_RANGE_FACTOR = 3.0
# Weight of the pooled cycle as a prior, expressed as an equivalent number of samples per group.
_PRIOR_SAMPLES = 0.5


def fit_states(
    df: DataFrame, features: Sequence[str], n_states: int, seed: int = 1
) -> DataFrame:
    """Fit k-means on finite features and return the ``centre`` of each ``state``, numbered in centre order."""
    values = _repartition_for_fit(
        df.select(*(col(name).alias(f"x{i}") for i, name in enumerate(features)))
    )
    vectors = values.select(array_to_vector(array(*values.columns)).alias("features"))
    kmeans = KMeans(k=n_states, maxIter=100, tol=1e-3, seed=seed)
    centres = (
        []
        if df.isEmpty()
        else [centre.tolist() for centre in kmeans.fit(vectors).clusterCenters()]
    )
    if (
        len(centres) < n_states
        and len(distinct := df.select(*features).distinct().take(n_states + 1))
        <= n_states
    ):
        centres = [list(map(float, row)) for row in distinct]
    else:
        # Outliers and duplicates can dominate the initialization samples, leaving too few centres.
        # Fill in the missing ones with the rows furthest from any existing centre.
        for _ in range(n_states - len(centres)):
            distance = _nearest_centre(enumerate(centres), features)["distance"]
            centres.append(
                df.select(
                    max_by(array(*features), struct(distance, *features))
                ).first()[0]
            )
    return create_local_dataframe(
        df.sparkSession, enumerate(sorted(centres)), _CENTRES_SCHEMA
    )


def _repartition_for_fit(df: DataFrame) -> DataFrame:
    """Repartition the input if any partition has more than ``_FIT_TASK_ROWS`` rows."""
    n_rows, max_partition_rows = (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not n_rows or max_partition_rows <= _FIT_TASK_ROWS:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * math.ceil(n_rows / (parallelism * _FIT_TASK_ROWS))
    # K-means zips rows with norms computed in a second scan, so the row order must be deterministic.
    return df.repartition(n_partitions).sortWithinPartitions(*df.columns)


def nearest_state(centres: DataFrame, features: Sequence[str]) -> Column:
    """Return the state whose centre from ``fit_states`` is nearest to each row's features."""
    return _nearest_centre(centres.select("state", "centre").collect(), features)[
        "state"
    ]


def _nearest_centre(
    centres: Iterable[tuple[int, Sequence[float]]], features: Sequence[str]
) -> Column:
    distances = [lit(None).cast("struct<distance:double,state:int>")]
    for state, centre in centres:
        deltas = [col(feature) - x for feature, x in zip(features, centre, strict=True)]
        squared_distance = sum(delta * delta for delta in deltas)
        distances.append(
            struct(squared_distance.alias("distance"), lit(state).alias("state"))
        )
    return array_min(array(*distances))


def fit_daily_cycle(table: DataFrame, by: Sequence[str], field: str) -> DataFrame:
    """Fit a daily harmonic per group by least squares and return its ``level``, ``cosine`` and ``sine``.

    Outliers are excluded from the fit. Each group's coefficients are lightly regularized toward
    the pooled fit across all groups, which dominates for groups with too few samples.
    """
    value = col(field)
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], 1_000).alias("quartiles")
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    group_quartiles = materialize(table.groupBy(*by).agg(quartiles), "quartiles")
    inliers = lookup_join(table, group_quartiles, by).filter(
        F.abs(value - median) <= _OUTLIER_RANGE_FACTOR * (q3 - q1)
    )

    terms = {"c": cos(_day_angle()), "s": sin(_day_angle()), "v": value}
    products = ("cc", "cs", "ss", "cv", "sv")
    moments = inliers.groupBy(*by).agg(
        *(avg(term).alias(name) for name, term in terms.items()),
        *(regr_sxy(terms[a], terms[b]).alias(a + b) for a, b in products),
    )
    moments = materialize(moments, "moments")
    pooled = moments.agg(*(zeroifnull(F.sum(name)).alias(name) for name in products))
    cosine, sine = _solve_harmonic_coefficients(
        *pooled.select(*_solve_harmonic_coefficients(0.0, 0.0)).first()
    )
    level = col("v") - cosine * col("c") - sine * col("s")
    return moments.select(
        *by, level.alias("level"), cosine.alias("cosine"), sine.alias("sine")
    )


def _solve_harmonic_coefficients(
    prior_cosine: float, prior_sine: float
) -> tuple[Column, Column]:
    """Solve the two normal equations from the centred moments, with ridge regularization toward the prior."""
    ridge = _PRIOR_SAMPLES / 2
    cc = col("cc") + ridge
    cs = col("cs")
    ss = col("ss") + ridge
    cv = col("cv") + ridge * prior_cosine
    sv = col("sv") + ridge * prior_sine
    determinant = cc * ss - cs * cs
    return (cv * ss - sv * cs) / determinant, (sv * cc - cv * cs) / determinant


def _day_angle() -> Column:
    return pmod("time_ns", lit(DAY)) * (2 * math.pi / DAY)


def predict_daily_cycle(
    table: DataFrame, cycles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the ``predicted`` value at each row's timestamp, dropping rows whose group has no fitted cycle."""
    seasonal = col("cosine") * cos(_day_angle()) + col("sine") * sin(_day_angle())
    return lookup_join(table, cycles, by, "inner").select(
        *table.columns, (col("level") + seasonal).alias("predicted")
    )


def fit_linear_regression(
    df: DataFrame, by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a line per group on rows with a finite ``y`` and return ``n_train``, ``slope`` and ``intercept``.

    The slope and intercept are null if a group's training rows have fewer than two distinct ``x`` values.
    """
    target = finite(y)
    train_x = when(target.isNotNull(), col(x))
    can_fit = F.min(train_x) < F.max(train_x)
    return df.groupBy(*by).agg(
        count(train_x).alias("n_train"),
        when(can_fit, regr_slope(target, train_x)).alias("slope"),
        when(can_fit, regr_intercept(target, train_x)).alias("intercept"),
    )
