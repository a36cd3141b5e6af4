"""cardwatch: card-testing detection on Apache Spark.

Card testing is a burst of small, mostly declined payments used to find out which
stolen card numbers still work.  This package turns raw payment messages into a
day-partitioned transaction table, scores every merchant-minute against that
merchant's own robust baseline (median and median absolute deviation), applies
rolling per-source rules and a random-forest score to single transactions, and
keeps an alert history.  Everything is expressed as Spark DataFrame plans so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["config", "session"]
