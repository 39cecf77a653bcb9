"""Role suggestions for pending workers from their scan mix.

Receivers scan boxes, forklift drivers scan destinations, general operators
do both. Per-login features are aggregated from the stored scans (a plain
aggregate that partial-combines per task), and a random forest from Spark ML
is trained on active workers with a known scanning role. Shared logins are
left out of training because many people use them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorpace.settings import DEFAULT_RULES, Rules
from floorpace.shared import stored

FEATURES = ["box_share", "log_scans", "scans_per_day", "from_zero_share", "valid_share",
            "in_shift_share", "mean_hour"]


def role_features(stored_box: DataFrame, stored_dest: DataFrame) -> DataFrame:
    """One feature row per upper-cased login over all its stored scans."""
    cols = ["username", "day", "moved_at", "from_loc", "is_valid", "in_shift"]
    s = (stored_box.select(F.lit(1).alias("is_box"), *cols)
         .unionByName(stored_dest.select(F.lit(0).alias("is_box"), *cols)))
    agg = s.groupBy(F.upper("username").alias("login")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.avg("is_box").alias("box_share"),
        F.countDistinct("day").alias("days"),
        F.avg((F.col("from_loc") == "0").cast("int")).alias("from_zero_share"),
        F.avg(F.col("is_valid").cast("int")).alias("valid_share"),
        F.avg(F.col("in_shift").cast("int")).alias("in_shift_share"),
        F.avg(F.hour("moved_at")).alias("mean_hour"))
    return agg.select("login", "scans",
                      *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in
                        ("box_share", "from_zero_share", "valid_share", "in_shift_share", "mean_hour")],
                      F.log1p("scans").alias("log_scans"),
                      (F.col("scans") / F.col("days")).cast("double").alias("scans_per_day"))


def labelled(features: DataFrame, workers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Features of active workers whose role is a scanning role, with that role as label."""
    labels = (workers.filter(F.col("status") == F.lit(rules.status_active))
              .select(F.upper("username").alias("login"), F.upper(F.trim("role")).alias("role"))
              .filter(F.col("role").isin(*rules.scanning_roles)
                      & ~F.col("login").isin(*rules.shared_logins)))
    return features.join(labels, "login", "inner")


def train_role_model(training: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the role classifier on labelled feature rows."""
    indexer = StringIndexer(inputCol="role", outputCol="label", handleInvalid="skip").fit(training)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60,
                                    maxDepth=6, seed=seed)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        indexer.transform(training))
    # Scoring needs no label column: the indexer only served to number the roles.
    return PipelineModel(stages=fitted.stages + [
        IndexToString(inputCol="prediction", outputCol="suggested_role", labels=indexer.labels)])


def suggest_roles(model: PipelineModel, features: DataFrame, workers: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A role and a confidence for every pending worker with at least one stored scan."""
    pending = (workers.filter(F.col("status") == F.lit(rules.status_pending))
               .select("username", F.upper("username").alias("login")))
    scored = model.transform(pending.join(features, "login", "inner"))
    return scored.select("username", "suggested_role",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def suggest_pending_roles(stored_box: DataFrame, stored_dest: DataFrame, workers: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Train on active workers' roles and suggest one for each pending worker.

    The features, a row for each login, are written once and read for training and
    for the suggestions, so the scans are aggregated a single time.
    """
    features = stored(role_features(stored_box, stored_dest), "role-features")
    model = train_role_model(labelled(features, workers, rules))
    return suggest_roles(model, features, workers, rules)
