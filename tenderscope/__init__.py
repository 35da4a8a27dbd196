"""tenderscope: public-procurement market analytics on Apache Spark.

The package loads awarded-contract feeds, computes monthly market statistics,
finds low-competition (region, product code) markets, screens them for dominant
winners and price dumping, discovers active suppliers, and matches new tender
notices against the resulting watchlist.

Layout:

* ``functions``  column-expression helpers (rounding, parsing, JSON access)
* ``sources``    table schemas, readers and writers
* ``operators``  DataFrame-to-DataFrame building blocks of each job
* ``plans``      runnable jobs over a folder of stored tables
* ``streaming``  Structured Streaming versions of the collector and monitor
"""

from tenderscope.config import Settings

__all__ = ["Settings"]
