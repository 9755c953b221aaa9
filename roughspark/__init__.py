"""Rough-set attribute reduction on Spark DataFrames.

Given a numeric decision table (attribute values plus a class label), the
library selects a smaller set of attributes by how well they determine the
label.  Every step is a DataFrame operator:

* ``sources``   -- validate observations, parse CSV export lines, read
  candidate lists, job arguments and similarity lists; write results.
* ``functions`` -- column expressions shared by the operators (validation,
  number parsing, equal-width bin codes, seeded ordering keys).
* ``operators`` -- bins, equivalence classes and dependency, subset scoring,
  block layouts and reduct picks, column cosine and greedy similarity groups.
* ``plans``     -- end-to-end reduction jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of the incremental reports.
* ``queries``   -- ready-made reports over a folder of input tables.
"""

from roughspark.operators.bins import Bins, fit_bin_model

__all__ = ["Bins", "fit_bin_model"]
