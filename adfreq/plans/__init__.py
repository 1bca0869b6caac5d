"""End-to-end reports and audits built from the operators.

Each report has a DataFrame form taking DataFrames, and a thin form taking
``(spark, folder)`` that reads the stored tables from ``folder``.
"""
