"""cohortscope: cohort and panel analytics for labour-market movement data on Apache Spark.

The package turns raw job-movement declarations and occupation lookup tables into
exposure cohorts, monthly cohort and family series, seasonal adjustments, per-series
dynamics models, robust trend comparisons and difference-in-differences estimates.
Every step is a DataFrame -> DataFrame function; per-series numerical fits run inside
grouped Pandas UDFs so any number of series is fitted in parallel.
"""

import sys

from pyspark import cloudpickle

# Python workers may lack this package on their path: they get its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "session"]
