"""Standard normal density and distribution function as Spark column expressions.

Spark has no ``erf``. The distribution function uses Marsaglia's (2004)
series Phi(z) = 1/2 + phi(z) (z + z^3/3 + z^5/(3*5) + ...), summed with a
higher-order ``aggregate`` over a fixed number of terms; beyond |z| = 8 it
returns 0 or 1, where the double result is already exact to 1e-15. These run
only on aggregated rows (one per cohort or test), never per reservation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 200
TAIL_Z = 8.0


def normal_pdf(x: Column, mean: Column | float = 0.0, sd: Column | float = 1.0) -> Column:
    """Density of the normal distribution with ``mean`` and standard deviation ``sd``."""
    mean_c = mean if isinstance(mean, Column) else F.lit(mean)
    sd_c = sd if isinstance(sd, Column) else F.lit(sd)
    z = (x - mean_c) / sd_c
    return F.exp(-0.5 * z * z) / (sd_c * F.lit(math.sqrt(2 * math.pi)))


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function Phi(z); null for null."""
    zz = z * z
    # Terms t_k = z^(2k+1) / (1*3*...*(2k+1)); t_{k+1} = t_k * z^2 / (2k+3).
    acc = F.aggregate(
        F.sequence(F.lit(1), F.lit(SERIES_TERMS)),
        F.struct(z.alias("term"), z.alias("total")),
        lambda s, k: F.struct(
            (s["term"] * zz / (2 * k + 1)).alias("term"),
            (s["total"] + s["term"] * zz / (2 * k + 1)).alias("total"),
        ),
        lambda s: s["total"],
    )
    series = 0.5 + normal_pdf(z) * acc
    return (
        F.when(z.isNull(), F.lit(None).cast("double"))
        .when(z < -TAIL_Z, F.lit(0.0))
        .when(z > TAIL_Z, F.lit(1.0))
        .otherwise(F.least(F.greatest(series, F.lit(0.0)), F.lit(1.0)))
    )
