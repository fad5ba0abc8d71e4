"""pantry: restaurant and delivery analytics on Spark.

The library turns raw restaurant and pizza-delivery feeds into typed tables and
answers the business questions asked of them: customer spend, favourites and
loyalty points, purchases around a membership date, order volumes, courier
speed and success rates, ingredient usage, readable order labels and revenue.

Layout:

* ``pantry.sources``   -- declared feed schemas, feed readers, table writers
* ``pantry.functions`` -- column expressions shared by the operators
* ``pantry.operators`` -- DataFrame-in, DataFrame-out analytics
* ``pantry.plans``     -- runnable jobs: read feeds from a folder, run, write
* ``pantry.streaming`` -- Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
