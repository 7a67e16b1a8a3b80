"""lendwise: merchant fraud and credit-risk analytics on Spark.

From a food-delivery marketplace's order history the library flags faked
orders, measures each shop's net sales and growth on a business calendar,
decides which shops may borrow, sizes their credit lines and warns when sales
fall away.  Every step is a DataFrame-to-DataFrame function made of built-in
Spark expressions, parameterised by an explicit run date and a ``Policy``.
"""

from lendwise.policy import AS_CODED, DOCUMENTED, Policy

__all__ = ["AS_CODED", "DOCUMENTED", "Policy"]
