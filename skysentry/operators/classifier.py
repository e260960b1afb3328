"""A crawler classifier learnt from analyst labels and daily client features.

Training and scoring are distributed MLlib stages: a logistic regression over
the (log-scaled) eight behaviour features of each client-day, fitted on the
client-days that carry an analyst verdict and applied to every client-day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysentry.session import stored

FEATURES = ["block_requests", "requests", "critical_requests", "user_agents", "min_gap_s",
            "short_gaps", "trips", "cookies"]
NO_GAP_S = 86_400.0


def model_inputs(features: DataFrame) -> DataFrame:
    """Feature columns as doubles; a missing minimum gap counts as a whole day."""
    cols = []
    for f in FEATURES:
        c = F.col(f).cast("double")
        if f == "min_gap_s":
            c = F.coalesce(c, F.lit(NO_GAP_S))
        cols.append(F.log1p(c).alias(f"x_{f}"))
    return features.select("day", "ip", *cols)


def train_and_score(features: DataFrame, verdicts: DataFrame, reg_param: float = 0.01,
                    max_iter: int = 50) -> DataFrame:
    """(day, ip, crawler_probability, verdict) for every client-day.

    ``verdicts``: (day, ip, verdict) with verdict 1 crawler or 0 human.  Scaling, fitting and
    scoring each read the inputs, so these are stored first.
    """
    inputs = stored(model_inputs(features), "classifier-inputs")
    train = inputs.join(verdicts.select("day", "ip", F.col("verdict").cast("double").alias("label")),
                        ["day", "ip"])
    stages = [
        VectorAssembler(inputCols=[f"x_{f}" for f in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(inputs)
    out = scored.select("day", "ip", vector_to_array("probability")[1].alias("crawler_probability"))
    return out.join(verdicts.select("day", "ip", "verdict"), ["day", "ip"], "left")
