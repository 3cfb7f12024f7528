"""An order-propensity baseline trained on the training examples with Spark ML.

Features are computed from the two sequences with built-in array functions
(no Python per row): history length, counts of clicks, carts and orders,
whether and how recently the shown item itself was clicked, carted or
ordered, plus time since the last click and the 30-day order count. A
logistic regression is fitted on the training days and scored on the
held-out days; the result is one row of metrics per held-out day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.functions.days import as_day
from pitseq.functions.sequences import PAD
from pitseq.plans.training import training_set_backfill_with_features
from pitseq.session import work_path
from pitseq.sources.tables import Sources

FEATURES = [
    "f_length",
    "f_clicks",
    "f_carts",
    "f_orders",
    "f_item_clicked",
    "f_item_carted",
    "f_item_ordered",
    "f_item_recency",
    "f_since_click_days",
    "f_order_count",
]


def sequence_features(examples: DataFrame, n: int) -> DataFrame:
    """Add the numeric feature columns to examples (which carry the feature columns of the backfill)."""
    pairs = F.arrays_zip(F.col("actions").alias("i"), F.col("action_types").alias("t"))
    item_known = F.col("item_id").isNotNull()

    # Functions without a lambda are compiled, which counts over this many entries.
    def item_type(code: int):
        wanted = F.struct(F.col("item_id").alias("i"), F.lit(code).alias("t"))
        return F.when(item_known, F.array_contains(pairs, wanted)).cast("double")

    def without(code: int):
        return F.size(F.array_remove("action_types", F.lit(code)))

    first_seen = F.array_position(F.col("actions"), F.col("item_id"))
    length = without(PAD)
    recency = F.when((first_seen > 0) & (first_seen <= length), 1.0 - (first_seen - 1) / F.lit(float(n))).otherwise(
        0.0
    )
    features = [
        length.cast("double").alias("f_length"),
        *[
            (F.size("action_types") - without(c)).cast("double").alias(name)
            for c, name in ((1, "f_clicks"), (2, "f_carts"), (3, "f_orders"))
        ],
        item_type(1).alias("f_item_clicked"),
        item_type(2).alias("f_item_carted"),
        item_type(3).alias("f_item_ordered"),
        recency.cast("double").alias("f_item_recency"),
        F.coalesce(F.col("since_click_us") / F.lit(86_400_000_000.0), F.lit(400.0)).alias("f_since_click_days"),
        F.col("order_count").cast("double").alias("f_order_count"),
    ]
    return examples.select("*", *[F.coalesce(f, F.lit(0.0)).alias(name) for f, name in zip(features, FEATURES)])


def order_propensity(
    sources: Sources, first: str, first_held_out: str, last: str, n: int = 1000
) -> DataFrame:
    """Fit on [first, first_held_out) and report rows, orders, AUC and log loss per held-out day."""
    held = as_day(first_held_out, "first_held_out")
    examples = training_set_backfill_with_features(sources, first, last, n, padded=False)
    labelled = (
        sequence_features(examples.where(F.col("is_order").isNotNull()), n)
        .select("dt", F.col("is_order").cast("double").alias("label"), *FEATURES)
        .checkpoint(eager=True)
    )
    train = labelled.where(F.col("dt") < F.lit(held))
    test = labelled.where(F.col("dt") >= F.lit(held))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    # A model just fitted holds on to its session, which can't always be sent to tasks; a stored one doesn't.
    path = work_path(labelled.sparkSession, "order-propensity")
    pipeline.fit(train).write().save(path)
    scored = PipelineModel.load(path).transform(test)
    p1 = vector_to_array("probability").getItem(1)
    eps = 1e-12
    per_day = scored.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("long").alias("orders"),
        F.avg(
            -(F.col("label") * F.log(F.greatest(p1, F.lit(eps))) + (1 - F.col("label")) * F.log(F.greatest(1 - p1, F.lit(eps))))
        ).alias("log_loss"),
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    days = [r["dt"] for r in per_day.select("dt").collect()]
    aucs = []
    for d in sorted(days):
        day_scores = scored.where(F.col("dt") == F.lit(d))
        has_both = day_scores.agg(F.min("label"), F.max("label")).collect()[0]
        auc = evaluator.evaluate(day_scores) if has_both[0] != has_both[1] else None
        aucs.append((d, auc))
    spark = examples.sparkSession
    auc_df = spark.createDataFrame(aucs, "dt date, auc double")
    return per_day.join(auc_df, "dt", "left").select("dt", "rows", "orders", "auc", "log_loss")

