"""settlekit: order-to-payout reconciliation as Spark DataFrame jobs.

Marketplace, payment-provider and courier exports are normalised into
canonical order and collection tables, de-duplicated per weekly snapshot,
costed from a product catalogue and reconciled into one ledger row per
order, from which every report dataset is derived.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Functions sent to Python workers travel with their code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
