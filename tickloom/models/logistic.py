"""Logistic regression with a fallback for empty or single-class training data."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def fit_and_score(
    featurizer: Transformer,
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit on ``train_df`` and add the probability that ``label_col`` is true to ``test_df`` as ``output_col``.

    Training rows are weighted by ``weight``. If either class is missing, every row gets the Laplace-smoothed base rate.
    """
    class_totals = dict(train_df.groupBy(label_col).sum("weight").collect())
    if len(class_totals) < 2:
        return test_df.withColumn(
            output_col,
            lit((class_totals.get(True, 0) + 1) / (sum(class_totals.values()) + 2)),
        )
    train_features = featurizer.transform(train_df).withColumn(
        "label", col(label_col).cast("double")
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=50
    ).fit(train_features)
    probability = vector_to_array("probability")[1]
    return model.transform(featurizer.transform(test_df)).select(
        *test_df.columns, probability.alias(output_col)
    )
