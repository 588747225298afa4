"""recurra: subscription-business analytics on Spark.

Loads raw customer, subscription and feedback extracts (bronze), checks and cleans them
(silver), and derives recurring revenue, churn and feedback KPIs (gold) plus the reports
built on them. Every step is a DataFrame function over native Spark expressions.
"""

from recurra.context import RunContext, DEFAULT_AS_OF, DEFAULT_NOW, DEFAULT_RUN_ID

__all__ = ["RunContext", "DEFAULT_AS_OF", "DEFAULT_NOW", "DEFAULT_RUN_ID"]
