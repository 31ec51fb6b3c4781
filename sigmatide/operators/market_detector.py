"""Market-wide Spark ML random forest anomaly detector. Also covers tickers with too little history for their own."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatide.defaults import HOLDOUT_PARTS, SEED, NUM_TREES
from sigmatide.operators.detectors import DETECTOR_FEATURES, MIN_LABELLED_BARS
from sigmatide.operators.long_series import add_global_row_index
from sigmatide.operators.metrics import DECISION_THRESHOLD
from sigmatide.operators.pipelines import (
    repartition_deterministically,
    build_scaling_stages,
)
from sigmatide.operators.series import DAILY
from sigmatide.sources.schemas import BAR_KEY
from sigmatide.validation import require_columns, require_in_range

FOREST_DEPTH = 8


def split_market_train_test(
    df: DataFrame,
    features: Sequence[str] = DETECTOR_FEATURES,
    n_parts: int = HOLDOUT_PARTS,
    seed: int = SEED,
) -> DataFrame:
    """Checkpoint the bar features and add ``is_test`` and ``is_young`` (too few bars for a per-ticker detector).

    All ``is_young`` bars are held out. The rest are stratified by label, with ``1 / n_parts`` of each class (rounded
    up) sampled in hash order. A distributed sort of the keys finds the cutoff row for each class.
    """
    require_columns(df, *features, "label")
    require_in_range("The number of parts", n_parts, 2)
    is_young = (F.count("*").over(DAILY.whole) < MIN_LABELLED_BARS).alias("is_young")
    key_hash = F.xxhash64(*BAR_KEY, F.lit(seed)).alias("draw")
    bars = repartition_deterministically(
        df.select(*BAR_KEY, "label", is_young, key_hash, *features)
    )
    order = ["draw", *BAR_KEY]
    indexed, count = add_global_row_index(
        bars.filter("NOT is_young").select("label", *order), ["label", *order]
    )
    n_normal = indexed.filter("NOT label").count()
    cutoffs = [
        start + math.ceil(n / n_parts) - 1
        for start, n in ((0, n_normal), (n_normal, count - n_normal))
        if n
    ]
    is_test = F.col("is_young")
    for cutoff_row in indexed.filter(F.col("position").isin(cutoffs)).collect():
        is_sampled = F.struct(*order) <= F.struct(
            *(F.lit(cutoff_row[name]).alias(name) for name in order)
        )
        is_test |= (F.col("label") == cutoff_row["label"]) & is_sampled
    return bars.withColumn("is_test", is_test).drop("draw")


def fit_market_detector(
    train_df: DataFrame,
    features: Sequence[str] = DETECTOR_FEATURES,
    n_trees: int = NUM_TREES,
    max_depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> PipelineModel | None:
    """Fit a scaler and a random forest with balanced class weights. Return None unless both classes are present.

    Null features, such as those undefined over a flat period, are imputed with zero (no signal).
    """
    require_in_range("The number of trees", n_trees, 1)
    counts = dict(train_df.groupBy("label").count().collect())
    if len(counts) < 2:
        return None
    class_weight = (
        sum(counts.values())
        / 2
        / F.when(F.col("label"), counts[True]).otherwise(counts[False])
    )
    forest = RandomForestClassifier(
        labelCol="_class",
        weightCol="_weight",
        probabilityCol="_votes",
        numTrees=n_trees,
        maxDepth=max_depth,
        seed=seed,
    )
    pipeline = Pipeline(
        stages=[
            *build_scaling_stages([f"zeroifnull(`{name}`)" for name in features]),
            forest,
        ]
    )
    return pipeline.fit(
        train_df.withColumns(
            {"_class": F.col("label").cast("double"), "_weight": class_weight}
        )
    )


def apply_market_detector(detector: PipelineModel | None, bars: DataFrame) -> DataFrame:
    """Add the anomaly ``probability`` and ``predicted`` columns. Return no rows if ``detector`` is None.

    The forest does not fit in the CPU cache. Sorting each partition by the most important feature improves cache
    locality, because consecutive bars then follow mostly the same branches.
    """
    if detector is None:
        scored = bars.limit(0).withColumn("probability", F.lit(0.0))
    else:
        *scaling_stages, forest = detector.stages
        top_feature = vector_to_array("features")[
            int(forest.featureImportances.toArray().argmax())
        ].alias("_leading")
        scaled = (
            PipelineModel(scaling_stages)
            .transform(bars)
            .select(*bars.columns, "features", top_feature)
        )
        predictions = forest.transform(scaled.sortWithinPartitions("_leading"))
        scored = predictions.select(
            *bars.columns, vector_to_array("_votes")[1].alias("probability")
        )
    return scored.withColumn("predicted", F.col("probability") > DECISION_THRESHOLD)


def top_feature_importances(
    spark: SparkSession,
    detector: PipelineModel | None,
    top_n: int = 5,
    features: Sequence[str] = DETECTOR_FEATURES,
) -> DataFrame:
    """Return the detector's ``top_n`` most important ``features`` with their rank (``place``) and ``importance``."""
    importances = (
        detector.stages[-1].featureImportances.toArray().tolist() if detector else []
    )
    ranked = sorted(zip(features, importances), key=lambda pair: (-pair[1], pair[0]))[
        :top_n
    ]
    rows = [(rank, *pair) for rank, pair in enumerate(ranked, 1)]
    return spark.createDataFrame(
        rows, "place int, feature string, importance double"
    ).coalesce(1)
