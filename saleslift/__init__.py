"""saleslift: measure what drives sales, with every pass over the data on Spark.

The package profiles, cleans and joins retail sales and advertising tables,
builds calendar, lag and rolling features, and fits three Gaussian linear
models -- least squares, a random-intercept (mixed) model and a Bayesian
regression.  All three depend on the rows only through counts, means and
co-moments, so Spark computes those with ordinary aggregates and only small
matrices reach the driver.

Layout:

* ``sources``   -- declared table schemas, validated reads, CSV scans.
* ``functions`` -- column helpers and distribution functions.
* ``operators`` -- DataFrame-to-DataFrame steps and the estimators.
* ``plans``     -- the named jobs, each a function of ``(spark, root)``.
* ``streaming`` -- the weekly sales feed read as a stream.
"""

__version__ = "0.1.0"
