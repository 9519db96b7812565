"""shoplens: Spark jobs and DataFrame operators for online-shop data.

Order exports are normalised and denormalised, sales facts are reported and
rolled up, clickstreams are sharded and checked, event-log copies are compared,
telemetry is summarised, and a product catalogue is searched, all as DataFrame
operators and Structured Streaming jobs that scale with the cluster.
"""

__version__ = "0.1.0"
