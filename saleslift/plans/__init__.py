"""The named jobs, each a function of ``(spark, root)`` over the domain tables.

``jobs()`` maps every job name to its function, for the command line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
