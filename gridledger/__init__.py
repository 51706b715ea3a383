"""gridledger: a Spark-native reporting pipeline for a five-minute wholesale electricity market.

Raw price, unit dispatch and generator register feeds are loaded into a raw layer with file
lineage, validated and deduplicated into a clean layer, and rolled up into monthly tables
that serve three reports: regional price statistics, generation mix by fuel category and
the top generators with their capacity factors.  Everything runs as DataFrame / Spark SQL /
Structured Streaming plans; no Python code touches individual rows.
"""

__version__ = "0.1.0"
