"""Surgical-case billing and profitability on Spark.

``casecost.plans.reports`` holds the case billing, case profitability and
admission margin reports; ``casecost.jobs`` and ``casecost.streaming.jobs``
run them and their companions against a folder of source tables.
"""
