"""End-to-end queries and jobs.

Every public function here takes ``(spark, tables_dir)``: the session and the
folder holding the stored tables as ``<name>.parquet``. Jobs that store
results write below a fresh folder under the cluster's shared checkpoint
folder and return the stored table read back.
"""
