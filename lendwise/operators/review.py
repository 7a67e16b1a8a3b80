"""Analyst review: latest verdicts, how well the rules agree with them, samples for review,
and a fraud score learned from the verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.reports import global_rank
from lendwise.policy import DOCUMENTED, Policy

RATIO_RULES = ("fqz1", "fqz2", "fqz5")
SWEEP_THRESHOLDS = tuple(1.5 + 0.25 * i for i in range(11))
LABELS = ("faked", "genuine")


def latest_review_verdicts(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: its latest verdict (greatest reviewed_at, then review_id),
    the number of reviews and whether its verdicts ever disagreed.

    All four values are partial aggregates (``max_by``, ``count``, ``min``,
    ``max``), so an order reviewed many times never gathers in one task.
    """
    latest = F.max_by(F.struct("verdict", "reviewed_at"), F.struct("reviewed_at", "review_id"))
    agg = reviews.groupBy("order_id").agg(
        latest.alias("l"),
        F.count(F.lit(1)).alias("reviews"),
        (F.min("verdict") != F.max("verdict")).alias("changed"),
    )
    return agg.select(
        "order_id",
        F.col("l.verdict").alias("verdict"),
        F.col("l.reviewed_at").cast("timestamp_ntz").alias("reviewed_at"),
        "reviews",
        "changed",
    )


def _labelled_orders(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """Per labelled order with scored rows: label (1 faked, 0 genuine) and whether any row fired each rule."""
    per_order = scored.groupBy("order_id").agg(
        *[F.max(F.col(f"flag_{i}")).alias(f"fqz{i}") for i in range(1, 6)],
        F.max("is_faked").alias("any"),
    )
    labels = latest.where(F.col("verdict").isin(*LABELS)).select(
        "order_id", (F.col("verdict") == "faked").alias("positive")
    )
    return per_order.join(labels, "order_id")


def fraud_rule_agreement(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of each rule (and of is_faked) against analyst verdicts."""
    orders = _labelled_orders(scored, latest)
    rules = [f"fqz{i}" for i in range(1, 6)] + ["any"]
    long = orders.select(
        "positive",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("flagged")) for r in rules])).alias("x"),
    ).select("positive", "x.rule", "x.flagged")
    agg = long.groupBy("rule").agg(
        F.count_if(F.col("flagged") & F.col("positive")).alias("tp"),
        F.count_if(F.col("flagged") & ~F.col("positive")).alias("fp"),
        F.count_if(~F.col("flagged") & F.col("positive")).alias("fn"),
        F.count_if(~F.col("flagged") & ~F.col("positive")).alias("tn"),
    )
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    return agg.select("rule", "tp", "fp", "fn", "tn", prec.alias("precision"), rec.alias("recall"))


def fraud_threshold_sweep(scored: DataFrame, latest: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Flag counts and precision of the ratio rules under other thresholds.

    Each row is binned once per rule by how many thresholds its ratio exceeds;
    counts per (rule, bin) are then accumulated over the bins, so the orders
    are read once whatever the number of thresholds.
    """
    labels = latest.where(F.col("verdict").isin(*LABELS)).select(
        "order_id", (F.col("verdict") == "faked").alias("confirmed")
    )
    rows = scored.select("order_id", *RATIO_RULES).join(labels, "order_id", "left")
    per_rule = rows.select(
        "confirmed",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("ratio")) for r in RATIO_RULES])).alias("x"),
    ).select("confirmed", "x.rule", "x.ratio")
    bins = sum((F.when(F.col("ratio") > F.lit(float(t)), 1).otherwise(0) for t in thresholds), F.lit(0))
    counted = (
        per_rule.where(F.col("ratio").isNotNull())
        .withColumn("bin", bins)
        .groupBy("rule", "bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("confirmed").isNotNull()).alias("r"),
            F.count_if(F.col("confirmed")).alias("c"),
        )
    )
    thresholds_df = counted.sparkSession.createDataFrame(
        [(r, i, float(t)) for r in RATIO_RULES for i, t in enumerate(thresholds)], "rule string, k int, threshold double"
    )
    joined = F.broadcast(thresholds_df).join(counted, "rule", "left")
    above = F.col("bin") > F.col("k")
    out = joined.groupBy("rule", "k", "threshold").agg(
        F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce(F.sum(F.when(above, F.col("r"))), F.lit(0)).cast("bigint").alias("reviewed"),
        F.coalesce(F.sum(F.when(above, F.col("c"))), F.lit(0)).cast("bigint").alias("confirmed"),
    )
    prec = F.when(F.col("reviewed") > 0, F.col("confirmed") / F.col("reviewed"))
    return out.select("rule", "threshold", "flagged", "reviewed", "confirmed", prec.alias("precision"))


def sample_orders_for_review(faked: DataFrame, k: int = 20, seed: int = 7, salts: int = 32) -> DataFrame:
    """Per shop, ``min(k, n)`` of its flagged orders drawn uniformly without replacement.

    Each row gets a key hashed from the seed, its values and its number among equal rows, and the
    ``k`` smallest keys per shop win: the same rows and seed give the same sample, however they are
    partitioned.
    The selection runs in two rounds: top-``k`` within (shop, salt) groups,
    then within the shop among at most ``salts`` x ``k`` survivors, so a shop
    with a huge number of flagged orders is spread over ``salts`` tasks.
    """
    cols = faked.columns
    equal = Window.partitionBy(*cols).orderBy(F.lit(0))
    keyed = faked.withColumn("__u", F.xxhash64(F.lit(seed), *cols, F.row_number().over(equal))).withColumn("__salt", F.pmod(F.xxhash64("__u"), F.lit(salts)))
    first = keyed.withColumn(
        "__r", F.row_number().over(Window.partitionBy("shop_id", "__salt").orderBy("__u"))
    ).where(F.col("__r") <= k)
    second = first.withColumn("__r2", F.row_number().over(Window.partitionBy("shop_id").orderBy("__u"))).where(
        F.col("__r2") <= k
    )
    return second.select(*cols)


def hold_out(order_id, percent: int = 20):
    """True for the orders whose id hashes into a fixed ``percent`` % bucket."""
    return F.pmod(F.xxhash64(order_id), F.lit(100)) < percent


FEATURES = (
    "r1",
    "r2",
    "r5",
    "fqz3",
    "fqz4",
    "r1_null",
    "r2_null",
    "r5_null",
    "flag_1",
    "flag_2",
    "flag_3",
    "flag_4",
    "flag_5",
    "order_hour",
    "peak",
    "log_money",
    "near",
    "far",
)


def _feature_frame(scored: DataFrame, policy: Policy) -> DataFrame:
    def lg(c):
        return F.log1p(F.coalesce(F.col(c), F.lit(0.0)))

    return scored.select(
        "*",
        lg("fqz1").alias("r1"),
        lg("fqz2").alias("r2"),
        lg("fqz5").alias("r5"),
        F.col("fqz1").isNull().cast("double").alias("r1_null"),
        F.col("fqz2").isNull().cast("double").alias("r2_null"),
        F.col("fqz5").isNull().cast("double").alias("r5_null"),
        F.log1p(F.col("order_money").cast("double")).alias("log_money"),
        F.col("order_hour").isin(*policy.peak_hours).cast("double").alias("peak"),
        (F.col("fqz4") < policy.near_km).cast("double").alias("near"),
        (F.col("fqz4") > policy.far_km).cast("double").alias("far"),
    ).withColumn("fqz4", F.log1p(F.col("fqz4")))


def learned_fraud_scores(scored: DataFrame, latest: DataFrame, held_out_percent: int = 20, policy: Policy = DOCUMENTED):
    """Train a logistic regression on analyst verdicts and score every scored row.

    Labels: latest verdict 'faked' = 1, 'genuine' = 0 ('unsure' left out).
    Orders hashing into the held-out bucket never reach training.  Returns
    (scores, held_out) where ``scores`` has order_id, shop_id, order_date,
    score and ``held_out`` holds the labelled held-out rows with their score
    and ``is_faked`` for evaluation.  Training and scoring run in Spark ML.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = _feature_frame(scored, policy)
    for c in FEATURES:
        feats = feats.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(feats)
    labels = latest.where(F.col("verdict").isin(*LABELS)).select(
        "order_id", (F.col("verdict") == "faked").cast("double").alias("label")
    )
    labelled = assembled.join(labels, "order_id")
    train = labelled.where(~hold_out(F.col("order_id"), held_out_percent))
    model = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0).fit(train)
    scored_all = model.transform(assembled).withColumn("score", vector_to_array("probability")[1])
    scores = scored_all.select("order_id", "shop_id", "order_date", "score")
    held = (
        model.transform(labelled.where(hold_out(F.col("order_id"), held_out_percent)))
        .withColumn("score", vector_to_array("probability")[1])
        .select("order_id", "label", "score", F.col("is_faked").cast("double").alias("rule_score"))
    )
    return scores, held


def area_under_roc(df: DataFrame, score: str = "score", label: str = "label") -> float:
    """Area under the ROC curve of ``score`` for binary ``label`` (Spark ML evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC").evaluate(df)


def held_out_quality(held_out: DataFrame) -> DataFrame:
    """Area under the ROC curve of the learned score and of the rules' verdict, on orders kept out of training."""
    areas = area_under_roc(held_out, "score"), area_under_roc(held_out, "rule_score")
    return held_out.sparkSession.createDataFrame([areas], "learned_auc double, rules_auc double")


def learned_review_priority(scores: DataFrame) -> DataFrame:
    """Shops ranked by their expected number of faked orders (sum of scores), ties by shop_id."""
    per_shop = scores.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("score").alias("expected_faked")
    )
    return global_rank(per_shop, [F.col("expected_faked").desc(), F.col("shop_id").asc()]).select(
        "shop_id", "orders", "expected_faked", "rank"
    )
