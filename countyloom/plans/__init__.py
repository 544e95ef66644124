"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by its jobs: functions of
`(spark, data_dir)` that read the input tables and compose the transformations. Jobs that publish
output also take `output_dir`. Each domain's `sql` module provides a DuckDB SQL reference
implementation that the tests compare the jobs against.
"""
