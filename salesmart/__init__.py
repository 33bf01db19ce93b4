"""salesmart: a Spark-native sales warehouse.

Raw CRM and ERP extracts land as delimited text lines; the bronze layer parses
them into six typed raw tables, the silver layer cleans them, and the gold layer
publishes a star schema (customer and product dimensions with dense surrogate
keys, and a sales fact) together with the analytics and data-quality reports
built on it.

Layout:

* ``functions``  - column expressions (cleansing rules, match keys, code lists)
* ``operators``  - reusable DataFrame operators (latest record per key, validity
  ranges, dense keys, enrichment joins)
* ``sources``    - raw-table reader, landing-log parser and safe table storage
* ``plans``      - the silver, gold, analytics, quality, bronze and pipeline jobs
* ``streaming``  - Structured Streaming jobs over a landing folder
"""

from salesmart.settings import AS_OF

__all__ = ["AS_OF"]
