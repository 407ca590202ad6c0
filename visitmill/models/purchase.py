"""Purchase propensity model that predicts the probability that a session ends in a purchase."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, greatest, lit, log1p

from visitmill.functions.measures import coalesce_zero
from visitmill.operators.extract import with_fields

CATEGORIES = (
    "channel_grouping",
    "device_category",
    "operating_system",
    "sub_continent",
    "country",
    "medium",
)
COUNTS = ("hits", "pageviews", "bounces", "new_visits", "visit_number")
N_HASHED_FEATURES = 1 << 12

_UNBOUNDED_MAX_ITER = (1 << 31) - 1
_LEAST_VARIANCE, _FAR_VALUE = 0.01, 1e8


def build_purchase_examples(sessions: DataFrame) -> DataFrame:
    """Extract IDs, the ``bought`` label, categorical features and log-scaled counts from raw sessions."""
    return with_fields(sessions, "revenue", *CATEGORIES, *COUNTS).select(
        "row_id",
        "full_visitor_id",
        (coalesce_zero("revenue") > 0).alias("bought"),
        *CATEGORIES,
        *(log1p(greatest(column, lit(0))).alias(column) for column in COUNTS),
    )


def fit_purchase_model(
    examples: DataFrame,
    input_cols: Sequence[str] = (*CATEGORIES, *COUNTS),
    reg_param: float = 1e-4,
    tolerance: float = 1e-6,
) -> PipelineModel:
    """Fit a logistic regression to convergence. Its probabilities are calibrated despite the class imbalance.

    Categorical features are hashed, so the model needs no vocabulary and handles unseen values. Features are not
    standardized, which lets regularization shrink the coefficients of rare categories towards zero. For large tables,
    duplicate examples are aggregated into one weighted row, which leaves the loss unchanged.
    """
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=N_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        family="binomial",
        regParam=reg_param,
        standardization=False,
        tol=tolerance,
        maxIter=_UNBOUNDED_MAX_ITER,
    )
    labelled_df = examples.select(
        *input_cols, col("bought").cast("double").alias("label")
    )
    n_examples, min_label = labelled_df.agg(count("*"), F.min("label")).first()
    # Up to this size, no category is rare enough to slow convergence.
    if reg_param * n_examples <= 1:
        return PipelineModel([hasher, estimator.fit(hasher.transform(labelled_df))])
    weighted_df = hasher.transform(
        labelled_df.groupBy(*labelled_df.columns).agg(count("*").alias("weight"))
    )
    train_df = weighted_df.select("features", "label", "weight").union(
        _build_variance_floor_row(examples, n_examples, min_label)
    )
    return PipelineModel([hasher, estimator.setWeightCol("weight").fit(train_df)])


def _build_variance_floor_row(
    examples: DataFrame, n_examples: int, label: float
) -> DataFrame:
    """Build a synthetic outlier row with near-zero weight that adds ``_LEAST_VARIANCE`` to every feature's variance.

    MLlib's solver always scales features by their standard deviation. For a category seen once, this multiplies the
    penalty by the number of examples, so larger tables would need more and more iterations. Variance is quadratic
    in a feature value while the loss is only linear, so this row changes the loss gradient by at most 1e-10.
    """
    return examples.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(array_repeat(lit(_FAR_VALUE), N_HASHED_FEATURES)).alias(
            "features"
        ),
        lit(label).alias("label"),
        lit(_LEAST_VARIANCE * n_examples / _FAR_VALUE**2).alias("weight"),
    )


def with_purchase_probability(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``probability`` column with the predicted purchase probability."""
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )
