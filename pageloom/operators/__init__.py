"""Operators: DataFrame-in, DataFrame-out building blocks of the report and link jobs."""
