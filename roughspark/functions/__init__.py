"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM and stay within whole-stage code generation.
"""

import sys

from pyspark import cloudpickle

from roughspark.functions import kernels
from roughspark.functions.codes import bin_code, pack_key
from roughspark.functions.hashing import order_key
from roughspark.functions.text import (
    DECIMAL_TOKEN,
    ID_TOKEN,
    INT_TOKEN,
    drop_trailing_cr,
    is_blank,
)
from roughspark.functions.validity import (
    REASON_VALID,
    finite,
    observation_reason,
)

# Ship the task-side kernels with each job instead of requiring the package
# on every worker.
cloudpickle.register_pickle_by_value(sys.modules[kernels.__name__])

__all__ = [
    "DECIMAL_TOKEN",
    "ID_TOKEN",
    "INT_TOKEN",
    "REASON_VALID",
    "bin_code",
    "drop_trailing_cr",
    "finite",
    "is_blank",
    "observation_reason",
    "order_key",
    "pack_key",
]
