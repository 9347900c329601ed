"""tidyspark: data quality and cleaning of messy uploads and all-text tables on Spark.

Subpackages: ``functions`` (guarded column expressions), ``operators`` (profiles,
audits, cleaning steps, structural repairs), ``sources`` (records from stored upload
lines, loading, CSV round trips), ``plans`` (cleaning plans and reports),
``streaming`` (line ingest) and ``jobs`` (ready-made jobs over a folder of tables).
"""
