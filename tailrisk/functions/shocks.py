"""Reproducible standard normal shocks, one per scenario id.

``randn(seed)`` depends on how rows are partitioned, so the same job could give
different scenarios on a different cluster.  Each shock here is a pure function
of (seed, scenario id): the MD5 of ``"<seed>:<id>"`` gives two 32-bit uniforms
(hex digits 1-8 and 9-16), and the Box-Muller transform turns them into a
standard normal draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _uniform(hex8: Column) -> Column:
    return (F.conv(hex8, 16, 10).cast("double") + F.lit(0.5)) / F.lit(2.0**32)


def normal_shock(seed: int, scenario_id) -> Column:
    sid = F.col(scenario_id) if isinstance(scenario_id, str) else scenario_id
    h = F.md5(F.concat(F.lit(f"{seed}:"), sid.cast("string")))
    u1 = _uniform(F.substring(h, 1, 8))
    u2 = _uniform(F.substring(h, 9, 8))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
