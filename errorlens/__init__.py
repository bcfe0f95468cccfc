"""errorlens: find where and why a model's predictions go wrong, on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``),
column expressions (``functions``), table readers and stores (``sources``),
end-to-end jobs over the property-sale tables (``plans``) and incremental
versions of the extract (``streaming``).  Everything runs as Spark SQL and
MLlib jobs; only fixed-size results such as bounds, coefficients, centres
and metrics are brought to the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions this package sends to executors (Arrow-batched fits and
# predictions) are pickled together with their code, so executors need only
# numpy and pandas, not an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
