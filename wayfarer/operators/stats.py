"""Statistics over the cleaned reservations: cohorts, tests, fits, histograms.

Each statistic is an aggregate of sufficient statistics (counts, sums,
moments) computed in one distributed pass, followed by closed-form
arithmetic on a handful of aggregated rows. No per-row data reaches the
driver, and no group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.normal import normal_cdf, normal_pdf
from wayfarer.operators.reports import DISTANCE, NIGHTS, long_cohort, short_cohort
from wayfarer.schema import EQUIPMENT_FAMILIES

# Density curves are drawn at this many evenly spaced points ...
CURVE_POINTS = 1000
# ... from this distance to this distance, in miles, both included.
CURVE_FROM_MILES = 150.0
CURVE_TO_MILES = 950.0
# The two earliest years of data are treated as outliers by the cohort summary.
SKIP_EARLIEST_YEARS = 2


def cohort_summary(clean_df: DataFrame, skip_years: int = SKIP_EARLIEST_YEARS) -> DataFrame:
    """Centre and scale of each cohort's yearly mean distance across years.

    The ``skip_years`` earliest years are dropped by position, then years
    whose cohort mean is null. Centre is the unweighted mean of the n yearly
    means; scale is their population deviation times sqrt(n), which is
    larger than a standard error, so comparisons built on it are a rough
    ("pseudo") measure and not a significance test. One pass over the rows;
    everything after the per-year aggregate runs on one row per year.
    """
    per_year = clean_df.groupBy("Year").agg(
        F.avg(F.when(short_cohort(), F.col(DISTANCE))).alias("short"),
        F.avg(F.when(long_cohort(), F.col(DISTANCE))).alias("long"),
    )
    # One row per year (a few dozen): a global ordering window is cheap here.
    late = per_year.withColumn("_pos", F.row_number().over(Window.orderBy("Year"))).where(
        F.col("_pos") > skip_years
    )
    stats = late.agg(*[
        expr
        for c in ("short", "long")
        for expr in (
            F.count(c).alias(f"{c}_n"),
            F.avg(c).alias(f"{c}_centre"),
            (F.stddev_pop(c) * F.sqrt(F.count(c))).alias(f"{c}_scale"),
        )
    ])
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("cohort"),
            F.col(f"{c}_n").cast("bigint").alias("n_years"),
            F.col(f"{c}_centre").alias("centre"),
            F.col(f"{c}_scale").alias("scale"),
        )
        for c in ("short", "long")
    ])).alias("r")
    return stats.select(rows).select("r.*")


def pseudo_pvalue(summary: DataFrame) -> DataFrame:
    """One row: Phi((long centre - short centre) / short scale), or null when undefined."""
    one = summary.agg(
        F.max(F.when(F.col("cohort") == "short", F.col("centre"))).alias("cs"),
        F.max(F.when(F.col("cohort") == "short", F.col("scale"))).alias("ss"),
        F.max(F.when(F.col("cohort") == "long", F.col("centre"))).alias("cl"),
    )
    z = F.when(F.col("ss") != 0, (F.col("cl") - F.col("cs")) / F.col("ss"))
    return one.select(normal_cdf(z).alias("pseudo_p"))


def density_curves(
    summary: DataFrame,
    points: int = CURVE_POINTS,
    start: float = CURVE_FROM_MILES,
    stop: float = CURVE_TO_MILES,
) -> DataFrame:
    """Normal density of each cohort with a positive scale at evenly spaced distances.

    Each summary row (two at most) expands to its own ``points`` rows.
    """
    ok = summary.where(F.col("scale").isNotNull() & (F.col("scale") > 0))
    grid = ok.select(
        "cohort", "centre", "scale",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"),
    )
    x = F.lit(start) + F.col("i") * F.lit((stop - start) / (points - 1))
    return grid.select(
        "cohort",
        F.col("i").cast("int").alias("i"),
        x.alias("x"),
        normal_pdf(x, F.col("centre"), F.col("scale")).alias("density"),
    )


def welch_test(clean_df: DataFrame) -> DataFrame:
    """Welch's two-sample test of distance, short against long stays, all years pooled."""
    d = F.col(DISTANCE)
    s = F.when(short_cohort(), d)
    lo = F.when(long_cohort(), d)
    agg = clean_df.agg(
        F.count(s).alias("n_short"), F.avg(s).alias("mean_short"), F.var_samp(s).alias("var_short"),
        F.count(lo).alias("n_long"), F.avg(lo).alias("mean_long"), F.var_samp(lo).alias("var_long"),
    )
    vs = F.col("var_short") / F.col("n_short")
    vl = F.col("var_long") / F.col("n_long")
    se2 = vs + vl
    ok = (F.col("n_short") >= 2) & (F.col("n_long") >= 2) & (se2 > 0)
    t = F.when(ok, (F.col("mean_short") - F.col("mean_long")) / F.sqrt(se2))
    df_den = vs * vs / (F.col("n_short") - 1) + vl * vl / (F.col("n_long") - 1)
    dof = F.when(ok & (df_den > 0), se2 * se2 / df_den)
    out = agg.select(
        "n_short", "mean_short", "var_short", "n_long", "mean_long", "var_long",
        t.alias("t"), dof.alias("df"),
    )
    return out.withColumn("p_value", 2 * (1 - normal_cdf(F.abs(F.col("t")))))


def correlation(clean_df: DataFrame) -> DataFrame:
    """Pearson correlation of distance and stay length per Year and over all years.

    Only rows with a distance count; a year without any has ``n`` 0. Null when
    fewer than two rows count or either variable is constant. The all-years row
    has a null Year.
    """
    d = clean_df.select("Year", F.col(DISTANCE).alias("x"), _measured_nights().alias("y"))
    # One pass: a rollup yields the per-year groups and the grand total together.
    both = d.rollup("Year").agg(*_moments(), F.grouping_id().alias("_total"))
    return both.select(
        F.when(F.col("_total") == 0, F.col("Year")).alias("Year"),
        "n", _corr_expr().alias("correlation"),
    )


def _measured_nights() -> Column:
    """Stay length of rows with a distance, so that both variables cover the same rows."""
    return F.when(F.col(DISTANCE).isNotNull(), F.col(NIGHTS).cast("double"))


def _moments() -> list[Column]:
    return [
        F.count(F.col("x") + F.col("y")).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    ]


def _corr_expr() -> Column:
    den = F.sqrt(F.col("vx") * F.col("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return F.when(ok, F.col("cxy") / den)


def linear_fit(clean_df: DataFrame) -> DataFrame:
    """Least-squares line DistanceTraveled = intercept + slope * LengthOfStay, per Year.

    Only rows with a distance count; a year without any has ``n`` 0 and nulls.
    """
    d = clean_df.select("Year", _measured_nights().alias("x"), F.col(DISTANCE).alias("y"))
    m = d.groupBy("Year").agg(*_moments())
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    r2 = F.when(ok & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return m.select(
        "Year", "n",
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def distance_histogram(clean_df: DataFrame, width: float = 100.0) -> DataFrame:
    """Reservations per distance bin of ``width`` miles; empty bins are absent."""
    b = F.floor(F.col(DISTANCE) / width)
    return (
        clean_df.where(F.col(DISTANCE).isNotNull())
        .groupBy(b.alias("_bin"))
        .agg(F.count(F.lit(1)).alias("Reservations"))
        .select((F.col("_bin") * F.lit(width)).cast("double").alias("bin_start"), "Reservations")
    )


def distance_histogram_by_cohort(clean_df: DataFrame, width: float = 100.0) -> DataFrame:
    """Distance histograms of short and long stays with each bin's share of its cohort."""
    b = F.floor(F.col(DISTANCE) / width)
    cohort = F.when(short_cohort(), F.lit("short")).otherwise(F.lit("long"))
    counts = (
        clean_df.where(F.col(DISTANCE).isNotNull() & F.col(NIGHTS).isNotNull())
        .groupBy(cohort.alias("cohort"), b.alias("_bin"))
        .agg(F.count(F.lit(1)).alias("Reservations"))
    )
    # The window runs over the aggregated bins (a few hundred per cohort), not over rows.
    total = F.sum("Reservations").over(Window.partitionBy("cohort"))
    return counts.select(
        "cohort",
        (F.col("_bin") * F.lit(width)).cast("double").alias("bin_start"),
        "Reservations",
        (F.col("Reservations") / total).alias("share"),
    )


def distance_drivers(clean_df: DataFrame) -> DataFrame:
    """Least-squares effect of stay length, party size and equipment families on distance.

    Every (Year, FacilityID) has an intercept of its own, so only differences
    within a facility's year count. One row per predictor: ``Coefficient`` in
    miles per unit, its classical ``StdError`` and ``n``, the rows with a distance
    and a party size. A predictor that never varies within a group is left out and
    has nulls; if the others have no unique solution, so have they.

    Variables are centred on their group's means by taking covariances per
    group; one row with their sums is all that the equations are solved from.
    """
    families = {name: F.when(sum((F.coalesce(F.col(c), F.lit(0)) for c in members), F.lit(0)) > 0, 1).otherwise(0)
                for name, members in EQUIPMENT_FAMILIES.items()}
    predictors = [NIGHTS, "NumberOfPeople", "Tent", "Camper", "Watercraft", "RV", "Car"]
    variables = [*predictors, DISTANCE]
    rows = clean_df.where(F.col(DISTANCE).isNotNull() & F.col("NumberOfPeople").isNotNull()).select(
        "Year", "FacilityID", *[families.get(c, F.col(c)).cast("double").alias(f"v{i}") for i, c in enumerate(variables)])
    pairs = [(i, j) for i in range(len(variables)) for j in range(i + 1)]
    groups = rows.groupBy("Year", "FacilityID").agg(
        F.count(F.lit(1)).alias("n"), *[F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}_{j}") for i, j in pairs],
        *[(F.min(f"v{i}") < F.max(f"v{i}")).alias(f"varies{i}") for i in range(len(predictors))])
    total = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("groups"),
        F.array(*[F.coalesce(F.sum(F.col("n") * F.col(f"c{i}_{j}")), F.lit(0.0)) for i, j in pairs]).alias("products"),
        F.array(*[F.coalesce(F.bool_or(f"varies{i}"), F.lit(False)) for i in range(len(predictors))]).alias("varies"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                effect, error = _solve_centred(np.array(row.products), np.array(row.varies), row.n - row.groups)
                yield pd.DataFrame({"predictor": predictors, "Coefficient": effect, "StdError": error, "n": row.n})

    solved = total.mapInPandas(solve, "predictor string, Coefficient double, StdError double, n bigint")
    return solved.select("predictor", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("Coefficient", "StdError")], "n")


def _solve_centred(products: np.ndarray, varies: np.ndarray, free: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors, NaN where there are none.

    ``products`` is the lower triangle, row by row, of the summed products of all centred variables, the explained one
    last; ``free`` are the rows less the intercepts.
    """
    size = len(varies) + 1
    matrix = np.zeros((size, size))
    matrix[np.tril_indices(size)] = products
    matrix += np.tril(matrix, -1).T
    effect, error = np.full(size - 1, np.nan), np.full(size - 1, np.nan)
    used = np.flatnonzero(varies)
    scale = np.sqrt(np.diag(matrix)[used])
    # Scaled to correlations, so that units don't matter for telling whether there is one solution.
    related = matrix[np.ix_(used, used)] / np.outer(scale, scale)
    if not len(used) or np.linalg.eigvalsh(related)[0] < 1e-10:
        return effect, error
    inverse = np.linalg.inv(related) / np.outer(scale, scale)
    effect[used] = inverse @ matrix[used, -1]
    free -= len(used)
    if free > 0:
        left = max(matrix[-1, -1] - effect[used] @ matrix[used, -1], 0.0)
        error[used] = np.sqrt(left / free * np.diag(inverse))
    return effect, error
