"""Lead-time regression: least squares by MLlib, tree ensembles by :mod:`trees`.

Design matrix: the eleven numerics standardized, then one indicator per level
of division, region, ship mode and assigned factory (levels sorted, none
dropped; an unseen or null level gives all zeros).  Lines with a null label
or a null numeric are left out of fitting and scoring.

MLlib's scaler divides by the sample standard deviation rather than the
population one; the two differ by a constant factor per column, which
changes neither least-squares fitted values nor tree splits.
:func:`standardize_features` reports the population z-scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.operators.sampling import FOLDS, split_columns
from routewise.operators.trees import Growth, TreeEnsemble, fit_ensembles
from routewise.schema import LEAD_TIME, REGRESSION_CATEGORICALS, REGRESSION_NUMERICS

CANDIDATE_ORDER = ["linear", "random_forest", "gradient_boosting"]
DEEP_BOOSTING = "deep_gradient_boosting"
# Forest leaves hold at least so many lines: smaller ones only fit the noise
# of the label.
MIN_LEAF_ROWS = 20


# The published parameters of the tree ensembles.
GROWTHS = {
    "random_forest": Growth(trees=200, depth=12, least=MIN_LEAF_ROWS),
    "gradient_boosting": Growth(trees=200, depth=3, rate=0.08),
    DEEP_BOOSTING: Growth(trees=200, depth=5, rate=0.08),
}


def preprocessing_stages():
    """Scaler for the numerics, indexers and encoders for the categoricals."""
    idx = [f"_{c}_idx" for c in REGRESSION_CATEGORICALS]
    hot = [f"_{c}_hot" for c in REGRESSION_CATEGORICALS]
    return [
        VectorAssembler(inputCols=REGRESSION_NUMERICS, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_z", withMean=True, withStd=True),
        StringIndexer(inputCols=REGRESSION_CATEGORICALS, outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True),
        VectorAssembler(inputCols=["_num_z"] + hot, outputCol="features"),
    ]


def linear_pipeline(label: str = LEAD_TIME) -> Pipeline:
    """Preprocessing and ordinary least squares with intercept."""
    fit = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False, fitIntercept=True,
                           featuresCol="features", labelCol=label, predictionCol="prediction")
    return Pipeline(stages=preprocessing_stages() + [fit])


def design_rows(features: DataFrame, label: str = LEAD_TIME, *more: str) -> DataFrame:
    """Feature lines usable for fitting and scoring, with split and fold; ``more`` names further columns to keep."""
    ok = F.col(label).isNotNull()
    for c in REGRESSION_NUMERICS:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    cols = ["row_id", label] + REGRESSION_NUMERICS + REGRESSION_CATEGORICALS + list(more)
    return _with_split(features.where(ok).select(*dict.fromkeys(cols)))


def _with_split(df: DataFrame) -> DataFrame:
    """Add is_test and fold; the split is a pure function of row_id, so it is
    recomputed in place instead of joined."""
    return df.withColumns(split_columns())


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, rmse, mae and r2 over rows with both label and prediction."""
    y, p = F.col(label), F.col(prediction)
    rows = scored.where(y.isNotNull() & p.isNotNull())
    agg = rows.agg(
        F.count("*").alias("n"),
        F.avg((y - p) * (y - p)).alias("_mse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        (F.var_pop(y) * F.count("*")).alias("_sst"))
    return agg.select(
        "n", F.sqrt("_mse").alias("rmse"), "mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))


def _metrics(scored: DataFrame, label: str) -> dict:
    row = regression_metrics(scored, label, "prediction").first()
    return row.asDict()


@dataclass
class FittedCandidate:
    name: str
    model: PipelineModel | TreeEnsemble
    rmse: float
    mae: float
    r2: float
    cv_r2: list[float] = field(default_factory=list)

    @property
    def cv_r2_mean(self) -> float | None:
        return sum(self.cv_r2) / len(self.cv_r2) if self.cv_r2 else None

    @property
    def cv_r2_std(self) -> float | None:
        if not self.cv_r2:
            return None
        m = self.cv_r2_mean
        return (sum((x - m) ** 2 for x in self.cv_r2) / len(self.cv_r2)) ** 0.5


def fit_candidates(rows: DataFrame, names: list[str], folds: list[int | None], label: str = LEAD_TIME) -> dict:
    """Models by (name, fold), each fitted on the training lines outside that fold (``None``: on all).

    Preprocessing is refitted with every model.  All tree ensembles grow in one job.
    """
    train = rows.where(~F.col("is_test"))
    growths = {name: GROWTHS[name] for name in names if name != "linear"}
    fitted = fit_ensembles(train, growths, label, REGRESSION_NUMERICS, REGRESSION_CATEGORICALS, folds) if growths else {}
    if "linear" in names:
        fitted |= {("linear", fold): linear_pipeline(label).fit(train if fold is None else train.where(F.col("fold") != fold)) for fold in folds}
    return fitted


def fold_r2(rows: DataFrame, fitted: dict, label: str = LEAD_TIME) -> dict[str, list[float]]:
    """R² of each candidate on every fold, predicted by the model fitted without it."""
    parts = []
    for (name, fold), model in fitted.items():
        held = rows.where(~F.col("is_test") & (F.col("fold") == fold))
        scored = regression_metrics(model.transform(held), label, "prediction")
        parts.append(scored.select(F.lit(name).alias("name"), F.lit(fold).alias("fold"), "r2"))
    found = {(row["name"], row["fold"]): row["r2"] for row in reduce(DataFrame.unionByName, parts).collect()}
    return {name: [found[name, fold] for fold in range(FOLDS)] for name in dict.fromkeys(name for name, _ in fitted)}


def cross_validation_rows(spark, fitted: list[FittedCandidate]) -> DataFrame:
    data = [(c.name, f, float(r)) for c in fitted for f, r in enumerate(c.cv_r2)]
    return spark.createDataFrame(data, "model string, fold int, r2 double")


def select_best(fitted: list[FittedCandidate]) -> FittedCandidate:
    """Highest test R², then lowest RMSE, then candidate order."""
    order = {c.name: i for i, c in enumerate(fitted)}
    return sorted(fitted, key=lambda c: (-(c.r2 if c.r2 is not None else float("-inf")),
                                         c.rmse, order[c.name]))[0]


def comparison_table(spark, fitted: list[FittedCandidate]) -> DataFrame:
    best = select_best(fitted).name
    data = [(c.name, c.rmse, c.mae, c.r2, c.cv_r2_mean, c.cv_r2_std, c.name == best) for c in fitted]
    return spark.createDataFrame(
        data, "model string, rmse double, mae double, r2 double, cv_r2_mean double, "
              "cv_r2_std double, is_selected boolean")


def best_model_summary(comparison: DataFrame) -> DataFrame:
    """The winner (highest r2, then lowest rmse, then candidate order) and the
    mean r2 of the others.  ``comparison`` is small (one row per candidate)."""
    order = F.array_position(F.array(*[F.lit(n) for n in CANDIDATE_ORDER + [DEEP_BOOSTING]]),
                             F.col("model"))
    c = comparison.withColumn("_o", order)
    ranked = c.agg(
        F.min_by(F.struct("model", "r2", "rmse"),
                 F.struct((-F.col("r2")).alias("a"), F.col("rmse").alias("b"), F.col("_o").alias("c")))
        .alias("best"),
        F.sum("r2").alias("_sum"), F.count("*").alias("_n"))
    others = F.when(F.col("_n") > 1, (F.col("_sum") - F.col("best.r2")) / (F.col("_n") - 1)).otherwise(0.0)
    out = ranked.select(F.col("best.model").alias("best_model"), F.col("best.r2").alias("best_r2"),
                        F.col("best.rmse").alias("best_rmse"), others.alias("others_mean_r2"))
    summary = F.concat(
        F.lit("Selected "), F.col("best_model"), F.lit(": test R² "), F.format_number("best_r2", 4),
        F.lit(", RMSE "), F.format_number("best_rmse", 4), F.lit(" days; the other candidates average R² "),
        F.format_number("others_mean_r2", 4), F.lit("."))
    return out.withColumn("summary", summary)


def feature_names(model: PipelineModel) -> list[str]:
    """Names of the design-matrix positions: numerics, then ``column_level``."""
    indexer = next(s for s in model.stages if s.__class__.__name__ == "StringIndexerModel")
    names = list(REGRESSION_NUMERICS)
    for col, labels in zip(REGRESSION_CATEGORICALS, indexer.labelsArray):
        names += [f"{col}_{level}" for level in labels]
    return names


def importances(fitted: FittedCandidate) -> list[tuple[str, float]]:
    """Split gains of the trees, or the size of the linear coefficients per population standard deviation."""
    if isinstance(fitted.model, TreeEnsemble):
        return fitted.model.importances()
    scaler = next(s for s in fitted.model.stages if s.__class__.__name__ == "StandardScalerModel")
    rows = fitted.model.stages[-1].summary.numInstances if fitted.model.stages[-1].hasSummary else None
    values = [abs(v) for v in fitted.model.stages[-1].coefficients.toArray().tolist()]
    if rows:  # the scaler divides by the sample standard deviation
        numerics = len(scaler.std)
        values = [v * ((rows - 1) / rows) ** 0.5 if i < numerics else v for i, v in enumerate(values)]
    return list(zip(feature_names(fitted.model), values))


def feature_importance_rows(spark, fitted: list[FittedCandidate], top: int = 12) -> DataFrame:
    data = []
    for c in fitted:
        ranked = sorted(importances(c), key=lambda t: (-t[1], t[0]))[:top]
        data += [(c.name, i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(data, "model string, rank int, feature string, importance double")


def encoding_vocabulary(features: DataFrame) -> DataFrame:
    """(indicator, col, level, position) learned from training lines."""
    train = _with_split(features).where(~F.col("is_test"))
    levels = train.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ci"), F.lit(c).alias("col"), F.col(c).alias("level"))
        for i, c in enumerate(REGRESSION_CATEGORICALS)])).alias("x")).select("x.*") \
        .where(F.col("level").isNotNull()).distinct()
    # At most a few hundred levels: the numbering window runs on that small table.
    numbered = levels.withColumn("_i", F.row_number().over(Window.orderBy("ci", "level")) - 1)
    return numbered.select(F.concat_ws("_", "col", "level").alias("indicator"), "col", "level",
                           (F.lit(len(REGRESSION_NUMERICS)) + F.col("_i")).cast("int").alias("position"))


def standardize_features(features: DataFrame) -> DataFrame:
    """Long-form population z-scores of the numerics, fitted on training lines."""
    rows = _with_split(features)
    stats = rows.where(~F.col("is_test")).agg(*[
        F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in REGRESSION_NUMERICS])
    joined = rows.crossJoin(F.broadcast(stats.select(*[F.col(c).alias(f"_s_{c}") for c in REGRESSION_NUMERICS])))
    zs = []
    for c in REGRESSION_NUMERICS:
        m, s = F.col(f"_s_{c}.m"), F.col(f"_s_{c}.s")
        z = F.when(s == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - m) / s)
        zs.append(F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), z).alias("z")))
    return joined.select("row_id", F.explode(F.array(*zs)).alias("x")).select("row_id", "x.feature", "x.z")


def save_model(model: PipelineModel | TreeEnsemble, name: str, path: str) -> None:
    """Save the model and its name side by side under ``path``."""
    spark = SparkSession.getActiveSession()
    if isinstance(model, TreeEnsemble):
        model.save(spark, f"{path}/model")
    else:
        model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("overwrite").json(f"{path}/name")


def load_model(spark, path: str) -> tuple[str, PipelineModel | TreeEnsemble] | None:
    """The saved (name, model), or None when nothing was saved at ``path``."""
    try:
        name = spark.read.json(f"{path}/name").first()["name"]
    except AnalysisException as missing:  # an absent model is a normal state, not an error
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return name, (TreeEnsemble.load(spark, f"{path}/model") if name in GROWTHS else PipelineModel.load(f"{path}/model"))
