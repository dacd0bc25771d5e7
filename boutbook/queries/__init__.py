"""Predefined queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.boutbook.outputDir``, falling back to ``spark.checkpoint.dir``. To update a
fixed location, call the underlying job in ``boutbook.plans`` or ``boutbook.streaming`` directly.
"""
