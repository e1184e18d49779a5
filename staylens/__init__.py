"""staylens: short-term-rental market analytics on Apache Spark.

The package cleans raw listing and availability-calendar data, builds a star
schema with occupancy and revenue per listing, and computes market figures,
price distributions, regression statistics, a boosted-tree price model and
k-means listing segments, all as DataFrame and MLlib jobs.

Layout:
  functions/  Column -> Column expressions (parsing, rounding) and scalar math
  sources/    readers and writers: raw tables, landed CSV, stored tables, models
  operators/  DataFrame -> DataFrame operators (cleaning, star schema, market,
              distributions, inference, pricing, segments)
  plans/      multi-step jobs that write tables (star build, rebuild, training)
  streaming/  Structured Streaming versions of the calendar and scoring jobs
  queries     one function per named query, taking (spark, source_dir)
"""

__version__ = "0.1.0"
