"""larder: Spark-native data preparation and warehouse loading for an online shop.

The package is a set of plain functions, ``DataFrame -> DataFrame`` or
``Column -> Column``, composed with ``DataFrame.transform``:

* ``larder.functions``  column expressions (text, phones, emails, dates, JSON)
* ``larder.operators``  table operators (dedupe, cleaning, transforms,
  validation, quality metrics, repair, warehouse loading, ordered fills)
* ``larder.sources``    readers and writers (tables, dropped text files,
  stored API responses, exported documents, CSV/JSON sinks, JDBC)
* ``larder.streaming``  incremental extraction by high-water mark and
  Structured Streaming ingestion
* ``larder.plans``      end-to-end jobs over a folder of source tables
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
