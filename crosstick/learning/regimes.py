"""Cluster per-symbol, per-minute features into market regimes."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from crosstick.frames import derive, aggregate_by
from crosstick.functions import clock
from crosstick.operators.gap import BAD_TICK_BPS
from crosstick.session import stage

FEATURES = ("spread_level", "gap_level", "open_share")


def compute_minute_features(spreads_df: DataFrame, min_seconds: int = 10) -> DataFrame:
    """Compute the bid-ask spread, cross-venue gap and fraction of profitable seconds per symbol and minute.

    Minutes with fewer than ``min_seconds`` observations are dropped.
    """
    features_df = aggregate_by(
        spreads_df,
        ["symbol", f"{clock.floor_to('time_sec', 60)} AS minute_sec"],
        seconds="count(*)",
        spread_level="log1p(avg(10000 * a_spread / a_mid))",
        gap_level=f"log1p(avg(least(abs(gap_bps), {BAD_TICK_BPS})))",
        open_share="count_if(roi_pct > 0) / count(*)",
    )
    return features_df.filter(f"seconds >= {min_seconds}").drop("seconds")


def cluster_regimes(
    features_df: DataFrame, output: str, num_regimes: int = 4, seed: int = 7
) -> DataFrame:
    """Add ``regime`` using k-means on standardised features, and save the fitted pipeline to ``output/model``."""
    features_df = stage(features_df, "conditions")
    if features_df.isEmpty():
        return derive(features_df, regime="int(NULL)")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="measured"),
        StandardScaler(inputCol="measured", outputCol="features", withMean=True),
        KMeans(k=num_regimes, seed=seed, predictionCol="regime", maxIter=100, tol=1e-3),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    model.save(f"{output}/model")
    return model.transform(features_df).selectExpr(*features_df.columns, "regime")
