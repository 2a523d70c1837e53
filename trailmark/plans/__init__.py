"""Jobs over a folder of raw tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs with their declared schemas and composes
the operators. Jobs that publish tables write them under the shared work
folder and return the published result read back.
"""
