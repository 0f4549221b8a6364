"""quarry: table ingestion, structured queries, change capture and lake
maintenance expressed as Spark DataFrame plans.

Sub-packages:

* ``quarry.sources``    - reading staged uploads, tables and change records
* ``quarry.functions``  - column-level helpers (name clean-up, lenient
  comparison, JSON value typing)
* ``quarry.operators``  - DataFrame-to-DataFrame building blocks (request
  compilation, change parsing and application, delivery, maintenance)
* ``quarry.streaming``  - Structured Streaming jobs (record landing and
  replica maintenance through ``foreachBatch``)
* ``quarry.plans``      - end-to-end jobs over a folder of input tables, each a
  function ``(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
