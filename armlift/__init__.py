"""A/B-experiment analytics for marketplace click and order logs, on Spark.

The library cleans and deduplicates the event logs, attaches real and
expected orders, expands experiment memberships into a fact table, aggregates
click, order and money metrics per experiment arm, traffic split and
placement level, and compares every test arm with every control arm.
"""

__version__ = "0.1.0"
