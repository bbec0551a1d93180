"""medallion: Spark-native operators for layered (bronze, silver, gold) snapshot pipelines.

Raw snapshots are appended to an append-only history. Operators collapse that
history to current state, parse free-text measurements and tags, separate
accepted rows from quarantined ones, derive bridge, wide and rollup tables,
and reconcile the layers with data checks. Everything is expressed with the
DataFrame API so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
