"""Predefined queries over a folder of input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write their
results use a new scratch folder; call the job directly to choose the output location.
"""
