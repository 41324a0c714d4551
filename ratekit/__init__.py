"""ratekit: college-going-rate reports and warehouse loads on Spark.

Raw, partly suppressed count tables (postsecondary enrollment and high-school
completion) become typed rate reports per school, district and state and
student group, with profiling, audits, streaming ingest and a warehouse load.
"""

__version__ = "0.1.0"
