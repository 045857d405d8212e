"""Credit-risk classifier on cleansed records with Spark ML.

Coded attributes are indexed and one-hot encoded, numeric texts are parsed
and imputed, and a logistic regression learns ``Risk = 2`` (bad). Fitting and
scoring are distributed Spark ML stages: indexers and the imputer fit with
aggregate passes, and the regression trains with tree-aggregated gradients.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_number

# Cleansed text columns used as categories.
CATEGORICAL_FEATURES = (
    "Credit_history",
    "Savings",
    "Employment",
    "Personal_status",
    "Other_debtors",
    "Property",
    "Installment_plans",
    "Housing",
    "Job",
    "Telephone",
    "Foreign_worker",
    "Month",
    "Days",
    "File_month",
    "Version",
)
# Numeric features: cleansed numbers and number texts.
NUMERIC_FEATURES = (
    "Duration",
    "Credit_amount",
    "Installment_rate",
    "Residence",
    "Age",
    "Existing_credits",
    "Dependents",
)
# Training rows that a task of the regression holds at once, about.
ROWS_PER_TASK = 250_000


def model_features(cleansed: DataFrame, max_age: float = 120.0, max_duration: float = 240.0) -> DataFrame:
    """Cleansed rows with numeric features as doubles and the label ``bad``.

    Ages in years and durations in months outside 0 to ``max_age`` and
    ``max_duration`` count as the nearest bound: mistyped values would
    otherwise outweigh all others in the regression.
    """
    numeric = {f"num_{c}": parse_number(F.col(c).cast("string"), "double") for c in NUMERIC_FEATURES}
    # Amounts are heavy-tailed: use a signed log.
    amount = numeric["num_Credit_amount"]
    numeric["num_Credit_amount"] = F.signum(amount) * F.log1p(F.abs(amount))
    numeric["num_Age"] = F.least(F.greatest(numeric["num_Age"], F.lit(0.0)), F.lit(max_age))
    numeric["num_Duration"] = F.least(F.greatest(numeric["num_Duration"], F.lit(0.0)), F.lit(max_duration))
    # Category labels get a prefix: ML attribute names may not be empty text.
    categories = {f"cat_{c}": F.concat(F.lit("="), F.col(c)) for c in CATEGORICAL_FEATURES}
    return cleansed.withColumns({**numeric, **categories}).withColumn(
        "bad", F.when(F.col("Risk").isNotNull(), (F.col("Risk") == 2).cast("double"))
    )


def feature_pipeline() -> Pipeline:
    cats = list(CATEGORICAL_FEATURES)
    nums = [f"num_{c}" for c in NUMERIC_FEATURES]
    indexer = StringIndexer(
        inputCols=[f"cat_{c}" for c in cats], outputCols=[f"idx_{c}" for c in cats], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"idx_{c}" for c in cats],
        outputCols=[f"oh_{c}" for c in cats],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=nums, outputCols=[f"imp_{c}" for c in nums], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"oh_{c}" for c in cats] + [f"imp_{c}" for c in nums] + [f"miss_{c}" for c in nums],
        outputCol="features",
    )
    return Pipeline(stages=[indexer, encoder, imputer, assembler])


def risk_regression(reg_param: float = 0.01) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="bad", regParam=reg_param, elasticNetParam=0.0,
        standardization=True, maxIter=30,
    )


def in_even_parts(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, of which there are ``count``, dealt out so that no task gets many more than ``ROWS_PER_TASK``."""
    return rows.repartition(max(-(-count // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism))


def _with_missing_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"miss_num_{c}": F.col(f"num_{c}").isNull().cast("double") for c in NUMERIC_FEATURES}
    )


def fit_risk_model(train: DataFrame) -> PipelineModel:
    """Fit the features and the regression on labelled cleansed rows.

    The regression keeps each part's features in memory, where they take far more
    room than the stored records, so its parts don't follow the files.
    """
    rows = _with_missing_flags(model_features(train))
    features = feature_pipeline().fit(rows)
    examples = in_even_parts(features.transform(rows).select("features", "bad"), train.count())
    # The regression reads its examples twice and then keeps its own copy in memory.
    examples.persist(StorageLevel.DISK_ONLY)
    regression = risk_regression().fit(examples)
    examples.unpersist()
    return PipelineModel([*features.stages, regression])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``Record_id`` and ``p_bad``, the predicted probability of a bad label."""
    scored = model.transform(_with_missing_flags(model_features(rows)))
    return scored.select("Record_id", vector_to_array("probability")[1].alias("p_bad"))


def train_and_score(
    current_cleansed: DataFrame, model_dir: str, holdout_mod: int = 10, train_below: int = 8
) -> DataFrame:
    """Train on labelled records with ``Record_id mod holdout_mod < train_below``;
    score every other record (held-out and unlabelled).

    The model is saved to the new folder ``model_dir`` and scoring uses the saved
    one. A freshly fitted model refers to its training data and session, which
    cannot always be sent to tasks.
    """
    in_train = F.col("Risk").isNotNull() & ((F.col("Record_id") % holdout_mod) < train_below)
    fit_risk_model(current_cleansed.where(in_train)).save(model_dir)
    return score(PipelineModel.load(model_dir), current_cleansed.where(~in_train))
