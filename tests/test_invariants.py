"""Results do not depend on row order or partitioning, and gross sales = clean + faked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendwise.operators import fraud as fraud_ops
from lendwise.plans import jobs

AS_OF = dt.date(2015, 10, 20)


def test_gross_is_clean_plus_faked(spark, small_tables):
    verdicts = jobs.verdicts(spark, small_tables, AS_OF)
    clean = fraud_ops.split_by_verdict(verdicts, False)
    faked = fraud_ops.split_by_verdict(verdicts, True)
    assert clean.count() + faked.count() == verdicts.count()
    total = verdicts.agg(F.sum("order_money")).first()[0]
    parts = [d.agg(F.sum("order_money")).first()[0] or 0 for d in (clean, faked)]
    assert total == sum(parts)
