"""fundwise: a Spark-native warehouse for disaster public-assistance funding.

Landed pages of a paged JSON API are unnested, cleaned and upserted into a keyed
project table; two funding facts, a location and a calendar dimension and a run
ledger are derived from it, and a set of analytic reports reads the result.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
