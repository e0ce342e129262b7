"""Predefined pipelines that run the operators and jobs on a warehouse export.

Every public function takes a SparkSession and the data directory described in ``sources.tables``,
and returns a DataFrame. Plans that persist data write to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules and ``.sql`` files contain equivalent DuckDB
reference queries, against which the plans are tested.
"""
