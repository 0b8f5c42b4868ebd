"""Batch jobs, organized into one package per domain.

In each package, ``queries`` contains ``(spark, folder)`` functions that each run one query on the
input tables in ``folder``. ``sql`` contains the equivalent DuckDB SQL for independent validation.
Other modules contain reusable logic that takes DataFrames or paths.
"""
