"""Customer segmentation using k-means on standardised log recency, frequency and spend (RFM)."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

NUM_SEGMENTS = 5
_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def fit_segments(
    rfm: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> PipelineModel:
    """Fit a pipeline that scales and clusters `rfm_measures` output, adding a `segment` column."""
    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0)) AS log_{name}" for name in _RFM_COLUMNS
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _RFM_COLUMNS], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
    ]
    preprocessor = Pipeline(stages=stages).fit(rfm)
    # Spark's KMeans fails if all points are identical, whereas BisectingKMeans returns one cluster.
    has_variance = preprocessor.stages[-1].std.numNonzeros() > 0
    estimator = KMeans(maxIter=50, tol=0.01) if has_variance else BisectingKMeans()
    estimator.setParams(k=num_segments, seed=seed, predictionCol="segment")
    return PipelineModel(
        [*preprocessor.stages, estimator.fit(preprocessor.transform(rfm))]
    )
