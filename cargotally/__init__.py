"""cargotally: Spark jobs that turn raw product-delivery lines into validated,
partitioned summary tables.

Subpackages:

* ``functions`` - column expressions (date parsing, code rules, unit conversion);
* ``operators`` - general DataFrame operators (filters, dedup, totals, quality rules);
* ``sources`` - typed CSV reads, the partitioned summary store, scratch folders;
* ``plans`` - the delivery preset, the batch job and the reports built on it;
* ``streaming`` - Structured Streaming jobs over the landing log.
"""

__version__ = "0.1.0"
