"""hostlens: host telemetry analytics on Spark.

Raw CPU counters and memory gauges become per-host, per-minute figures for
allocated and used capacity, through composable DataFrame operators that run
the same way over tables and streams.
"""

__version__ = "0.1.0"
