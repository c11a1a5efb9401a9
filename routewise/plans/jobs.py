"""Jobs over a data folder: each takes ``(spark, base_dir)`` and returns a
DataFrame.

``base_dir`` holds the input tables as ``<name>.parquet``.  Jobs share the
clean lines, the feature table, the scored candidates and fitted models of
their :class:`~routewise.plans.workspace.Workspace`, so a session that runs
several jobs builds each of those once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from routewise.operators import (approximate, audit, backtest, candidates, features, history, models, network, reallocation,
                                 reports, sampling, segments)
from routewise.plans.workspace import Workspace
from routewise.schema import LEAD_TIME
from routewise.sources import stores
from routewise.sources.published import OutputFolder, ml_reports
from routewise.sources.tables import FACTORY_COLUMNS, read_order_lines, store_raw_order_lines, table_path


def _ws(spark: SparkSession, base_dir: str) -> Workspace:
    return Workspace.of(spark, base_dir)


# Ingest, dimensions, cleaning ------------------------------------------------

def ingest_order_lines(spark, base_dir):
    """Delivered records bound by name to the raw schema, stored unchanged."""
    ws = _ws(spark, base_dir)
    raw = read_order_lines(spark, table_path(base_dir, "order_lines"))
    return store_raw_order_lines(raw, ws.path("raw_order_lines"))


def load_dimensions(spark, base_dir):
    return _ws(spark, base_dir).dims().factories.select(*FACTORY_COLUMNS, "is_default")


def clean_order_lines(spark, base_dir):
    return _ws(spark, base_dir).clean_lines()


class RecordsDoNotReconcile(RuntimeError):
    """Delivered records are neither clean lines nor quarantined."""


def quarantine_order_lines(spark, base_dir):
    """Store every delivered record that cleaning leaves out, with the reason, and check the counts."""
    ws = _ws(spark, base_dir)

    def build() -> DataFrame:
        # Counted while the records are written, without another pass.
        counts = Observation()
        labelled = history.label_records(ws.raw_lines()).observe(
            counts, F.count("*").alias("delivered"), F.count_if(F.col("reason").isNull()).alias("clean"))
        path = ws.path("quarantine")
        labelled.where(F.col("reason").isNotNull()).write.parquet(path)
        kept, left = ws.clean_lines().count(), spark.read.parquet(path).count()
        if counts.get["clean"] != kept or counts.get["delivered"] != kept + left:
            raise RecordsDoNotReconcile(f"{counts.get['delivered']} records delivered, {kept} clean, {left} quarantined")
        return spark.read.parquet(path)

    return ws.value("quarantine", build)


def monthly_restatements(spark, base_dir):
    return history.monthly_restatements(_ws(spark, base_dir).raw_lines())


def data_quality_audit(spark, base_dir):
    """The audit rows, also left as a document that other tools read."""
    ws = _ws(spark, base_dir)
    rows = ws.table("audit", lambda: audit.data_quality_audit(ws.input("order_lines")))
    ws.value("audit_report", lambda: stores.write_report(ws.path("audit_report"), "audit", rows) or True)
    return rows


# Features ---------------------------------------------------------------------

def _base(ws: Workspace) -> DataFrame:
    return features.base_features(ws.clean_lines(), ws.dims())


def geocode_customers(spark, base_dir):
    ws = _ws(spark, base_dir)
    return features.geocode_customers(ws.clean_lines(), ws.dims()).select(
        "row_id", "customer_lat", "customer_lon")


def assign_factories(spark, base_dir):
    ws = _ws(spark, base_dir)
    return features.assign_factories(ws.clean_lines(), ws.dims()).select(
        "row_id", "assigned_factory_id", "assigned_factory_name", "factory_lat", "factory_lon")


def shipping_distance(spark, base_dir):
    return _base(_ws(spark, base_dir)).select("row_id", "shipping_distance_km")


def impute_distance(spark, base_dir):
    return _ws(spark, base_dir).features().select("row_id", "shipping_distance_km")


def financial_ratios(spark, base_dir):
    return features.add_financial_ratios(_ws(spark, base_dir).clean_lines()).select(
        "row_id", "sales_per_unit", "profit_margin", "cost_ratio", "profit_per_unit")


def lead_time_proxy(spark, base_dir):
    return _ws(spark, base_dir).features().select("row_id", LEAD_TIME)


def demand_features(spark, base_dir):
    return _ws(spark, base_dir).features().select("row_id", "regional_demand", "product_popularity")


def group_lead_times(spark, base_dir):
    return _ws(spark, base_dir).features().select(
        "row_id", "avg_factory_lead_time", "avg_region_lead_time", "avg_shipmode_lead_time")


def factory_utilization(spark, base_dir):
    return _ws(spark, base_dir).features().select("row_id", "factory_utilization_score")


def minmax_scale(spark, base_dir):
    """The five whole-table 0-100 scaled measures behind the line scores."""
    ws = _ws(spark, base_dir)
    feats = ws.features()
    cap = ws.dims().factories.select(F.col("factory_id").alias("assigned_factory_id"),
                                     F.col("capacity_per_day").alias("_capacity"))
    lines = feats.join(F.broadcast(cap), "assigned_factory_id", "left")
    cong = F.col("regional_demand") / F.col("_capacity")
    ranges = lines.agg(
        F.min(LEAD_TIME).alias("lead_min"), F.max(LEAD_TIME).alias("lead_max"),
        F.min("shipping_distance_km").alias("km_min"), F.max("shipping_distance_km").alias("km_max"),
        F.min("profit_margin").alias("margin_min"), F.max("profit_margin").alias("margin_max"),
        F.min("profit_per_unit").alias("ppu_min"), F.max("profit_per_unit").alias("ppu_max"),
        F.min(cong).alias("cong_min"), F.max(cong).alias("cong_max"))
    scaled = lines.crossJoin(F.broadcast(ranges)).withColumns(features.scaled_columns())
    return scaled.select("row_id", "n_lead", "n_km", "n_margin", "n_ppu", "n_congestion")


def _feature_column(name):
    def job(spark, base_dir):
        return _ws(spark, base_dir).features().select("row_id", name)
    job.__name__ = name
    job.__doc__ = f"row_id and {name} of every feature line."
    return job


efficiency_score = _feature_column("shipping_efficiency_score")
profitability_score = _feature_column("profitability_score")
congestion_score = _feature_column("route_congestion_score")
risk_score = _feature_column("operational_risk_score")
confidence_score = _feature_column("recommendation_confidence")


def build_feature_table(spark, base_dir):
    return _ws(spark, base_dir).features()


def store_feature_table(spark, base_dir, fmt: str = "parquet"):
    """Write the feature table and return it read back with the declared schema."""
    ws = _ws(spark, base_dir)
    return stores.round_trip_features(ws.features(), ws.path(f"stored_features_{fmt}"), fmt)


def store_reports(spark, base_dir):
    """Persist the audit report (with any cluster and model reports already
    built) as one document and read the audit rows back."""
    ws = _ws(spark, base_dir)
    path = ws.path("reports")
    stores.write_reports(path, audit=data_quality_audit(spark, base_dir),
                         clusters=ws._values.get("k_search"),
                         models=ws._values.get("comparison_table"))
    return stores.read_audit_report(spark, path)


# Reallocation -----------------------------------------------------------------

def rank_candidates(spark, base_dir):
    return candidates.rank_candidates(_ws(spark, base_dir).scored_lines())


def _recommendations(ws: Workspace) -> DataFrame:
    return ws.table("recommendations", lambda: candidates.recommendations(ws.scored_lines()))


def recommend_reallocations(spark, base_dir):
    return _recommendations(_ws(spark, base_dir))


def top_recommendations(spark, base_dir, top_n: int | None = 5, sample_size: int | None = None):
    ws = _ws(spark, base_dir)
    sample = (sampling.sample_lines(ws.clean_lines(), sample_size, path=ws.path("sample_rank"))
              if sample_size else None)
    return reallocation.top_recommendations(_recommendations(ws), top_n, sample, ws.path("top_rank"))


def recommendation_coverage(spark, base_dir):
    ws = _ws(spark, base_dir)
    return reallocation.recommendation_coverage(ws.features(), ws.scored_lines())


def export_recommendations(spark, base_dir):
    ws = _ws(spark, base_dir)
    return stores.export_recommendations(_recommendations(ws), ws.path("recommendations_csv"))


def score_scenarios(spark, base_dir):
    ws = _ws(spark, base_dir)
    return reallocation.score_scenarios(ws.features(), ws.dims(), ws.input("scenarios"))


def order_what_if(spark, base_dir):
    ws = _ws(spark, base_dir)
    return reallocation.order_what_if(ws.features(), ws.scored_lines(), ws.input("what_if_orders"))


def top_reallocated_products(spark, base_dir):
    return reallocation.top_reallocated_products(_recommendations(_ws(spark, base_dir)))


def factory_gains(spark, base_dir):
    return reallocation.factory_gains(_recommendations(_ws(spark, base_dir)))


# Reports ----------------------------------------------------------------------

def _report(fn):
    def job(spark, base_dir):
        return fn(_ws(spark, base_dir).features())
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


factory_summary = _report(reports.factory_summary)
regional_summary = _report(reports.regional_summary)
monthly_sales = _report(reports.monthly_sales)
monthly_lead_time = _report(reports.monthly_lead_time)
flow_edges = _report(reports.flow_edges)
business_leaders = _report(reports.business_leaders)
risk_overview = _report(reports.risk_overview)
riskiest_products = _report(reports.riskiest_products)
region_risk = _report(reports.region_risk)
factory_bottlenecks = _report(reports.factory_bottlenecks)
low_margin_summary = _report(reports.low_margin_summary)
low_margin_lines = _report(reports.low_margin_lines)
state_summary = _report(reports.state_summary)
top_states = _report(reports.top_states)
top_routes = _report(reports.top_routes)
factory_coverage = _report(reports.factory_coverage)


def filter_order_lines(spark, base_dir):
    ws = _ws(spark, base_dir)
    return reports.filter_order_lines(ws.features(), ws.input("report_filters"))


def executive_dashboard(spark, base_dir):
    ws = _ws(spark, base_dir)
    return reports.executive_dashboard(ws.features(), ws.input("report_filters"))


def risk_dashboard(spark, base_dir):
    """The risk page as one row of nested sections."""
    ws = _ws(spark, base_dir)
    feats = ws.features()
    threshold = reports.low_margin_threshold(feats)

    def nested(df, name):
        return df.agg(F.collect_list(F.struct(*df.columns)).alias(name))

    def one(df, name):
        return df.select(F.struct(*df.columns).alias(name))

    parts = [one(reports.risk_overview(feats), "overview"),
             nested(reports.riskiest_products(feats), "riskiest_products"),
             nested(reports.region_risk(feats), "region_risk"),
             nested(reports.factory_bottlenecks(feats), "factory_bottlenecks"),
             one(reports.lines_below(feats, threshold), "low_margin"),
             nested(reports.low_margin_lines(feats, threshold=threshold), "lowest_margin_lines")]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


# Samples and approximations ------------------------------------------------------

def sample_lines(spark, base_dir, n: int = 2000):
    ws = _ws(spark, base_dir)
    return sampling.sample_lines(ws.clean_lines(), n, path=ws.path(f"sample_{n}"))


def sample_order_ids(spark, base_dir, n: int = 500):
    ws = _ws(spark, base_dir)
    return sampling.sample_order_ids(ws.clean_lines(), n, path=ws.path(f"order_sample_{n}"))


def holdout_split(spark, base_dir):
    return sampling.holdout_split(_ws(spark, base_dir).clean_lines())


def approx_iqr_fences(spark, base_dir):
    return approximate.approx_iqr_fences(_ws(spark, base_dir).input("order_lines"))


def approx_distinct_orders(spark, base_dir):
    return approximate.approx_distinct_orders(_ws(spark, base_dir).clean_lines())


def approx_low_margin_threshold(spark, base_dir):
    return approximate.approx_low_margin_threshold(_ws(spark, base_dir).features())


def approx_median_distance(spark, base_dir):
    return approximate.approx_median_distance(_base(_ws(spark, base_dir)))


# Profiles ---------------------------------------------------------------------

def _raw_job(fn):
    def job(spark, base_dir):
        return fn(_ws(spark, base_dir).input("order_lines"))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


profile_date_gap = _raw_job(audit.profile_date_gap)
profile_year_crosstab = _raw_job(audit.profile_year_crosstab)
profile_value_counts = _raw_job(audit.profile_value_counts)
profile_correlations = _raw_job(audit.profile_correlations)
profile_geo_cardinality = _raw_job(audit.profile_geo_cardinality)


def factory_outage_impact(spark, base_dir):
    return network.factory_outage_impact(_ws(spark, base_dir).scored_lines())


def plan_new_factory(spark, base_dir):
    ws = _ws(spark, base_dir)
    return network.plan_new_factory(ws.scored_lines(), ws.dims())


def capacity_reallocation(spark, base_dir):
    ws = _ws(spark, base_dir)
    return network.capacity_reallocation(ws.scored_lines(), ws.dims())


def check_lead_time_proxy(spark, base_dir):
    return history.check_lead_time_proxy(_ws(spark, base_dir).features())


# Models -----------------------------------------------------------------------

def _design(ws: Workspace) -> DataFrame:
    return ws.table("design_rows", lambda: models.design_rows(ws.features()))


def _fitted(ws: Workspace, name: str):
    return ws.value(f"model:{name}", lambda: models.fit_candidates(_design(ws), [name], [None])[name, None])


def _test_predictions(ws: Workspace, name: str) -> DataFrame:
    rows = _design(ws).where(F.col("is_test"))
    return _fitted(ws, name).transform(rows).select(
        "row_id", F.col(LEAD_TIME).alias("label"), "prediction")


def fit_linear(spark, base_dir):
    return _test_predictions(_ws(spark, base_dir), "linear")


def fit_random_forest(spark, base_dir):
    return _test_predictions(_ws(spark, base_dir), "random_forest")


def fit_boosted_trees(spark, base_dir):
    return _test_predictions(_ws(spark, base_dir), "gradient_boosting")


def fit_deep_boosted_trees(spark, base_dir):
    return _test_predictions(_ws(spark, base_dir), models.DEEP_BOOSTING)


def _fits(ws: Workspace) -> list:
    """The candidates fitted on the training lines with their test metrics
    (no cross-validation): enough to select the winner."""
    def build():
        out = []
        for n in models.CANDIDATE_ORDER:
            m = models.regression_metrics(_test_predictions(ws, n)).first()
            out.append(models.FittedCandidate(n, _fitted(ws, n), m["rmse"], m["mae"], m["r2"]))
        return out
    return ws.value("fits", build)


def _comparison(ws: Workspace) -> list:
    """The fitted candidates with five-fold cross-validated R² added."""
    def build():
        folds = models.fit_candidates(_design(ws), models.CANDIDATE_ORDER, list(range(sampling.FOLDS)))
        r2 = models.fold_r2(_design(ws), folds)
        return [models.FittedCandidate(c.name, c.model, c.rmse, c.mae, c.r2, r2[c.name]) for c in _fits(ws)]
    return ws.value("comparison", build)


def backtest_lead_time_model(spark, base_dir):
    """Errors of the linear model on each quarter, learned from earlier quarters only."""
    ws = _ws(spark, base_dir)
    return ws.value("backtest", lambda: backtest.backtest_lead_times(ws.clean_lines(), ws.dims()))


def train_and_select_model(spark, base_dir):
    ws = _ws(spark, base_dir)
    fitted = _comparison(ws)
    table = ws.value("comparison_table", lambda: models.comparison_table(spark, fitted))
    best = models.select_best(fitted)
    ws.value("saved_model", lambda: models.save_model(best.model, best.name, ws.path("model")) or True)
    ws.value("model_report", lambda: stores.write_report(ws.path("model_report"), "models", table) or True)
    return table


def cross_validate(spark, base_dir):
    return models.cross_validation_rows(spark, _comparison(_ws(spark, base_dir)))


def feature_importance(spark, base_dir):
    return models.feature_importance_rows(spark, _fits(_ws(spark, base_dir)))


def select_best_model(spark, base_dir):
    return models.best_model_summary(train_and_select_model(spark, base_dir))


def _best(ws: Workspace):
    """The winner by test R², then RMSE, then candidate order."""
    return models.select_best(_fits(ws))


def prediction_residuals(spark, base_dir):
    ws = _ws(spark, base_dir)
    best = _best(ws)
    pred = _test_predictions(ws, best.name).where(F.col("label").isNotNull())
    rng = pred.agg(F.min("label").alias("actual_min"), F.max("label").alias("actual_max"))
    return pred.crossJoin(F.broadcast(rng)).select(
        "row_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
        (F.col("label") - F.col("prediction")).alias("residual"), "actual_min", "actual_max")


def regression_metrics(spark, base_dir):
    """Test-line metrics of the formula stand-in predictor."""
    ws = _ws(spark, base_dir)
    feats = ws.features().withColumns(sampling.split_columns())
    pred = candidates.formula_lead_time(F.col("ship_mode"), F.col("shipping_distance_km"))
    rows = feats.where(F.col("is_test")).select(F.col(LEAD_TIME).alias("label"), pred.alias("prediction"))
    return models.regression_metrics(rows)


def standardize_features(spark, base_dir):
    return models.standardize_features(_ws(spark, base_dir).features())


def encode_categories(spark, base_dir):
    return models.encoding_vocabulary(_ws(spark, base_dir).features())


def save_and_reload_model(spark, base_dir):
    """Save the selected model with its name, reload it, score every line with both.

    Lines with a missing model input have no prediction.
    """
    ws = _ws(spark, base_dir)
    best = _best(ws)
    path = ws.path("saved_model")
    models.save_model(best.model, best.name, path)
    loaded = models.load_model(spark, path)
    if loaded is None:
        return spark.createDataFrame([], "row_id long, model_name string, prediction_saved double, "
                                         "prediction_loaded double")
    name, model = loaded
    rows = models.design_rows(ws.features())
    a = best.model.transform(rows).select("row_id", F.col("prediction").alias("prediction_saved"))
    b = model.transform(rows).select("row_id", F.col("prediction").alias("prediction_loaded"))
    return ws.features().select("row_id").join(a.join(b, "row_id"), "row_id", "left").select("row_id", F.lit(name).alias("model_name"),
                                      "prediction_saved", "prediction_loaded")


def _model_scored(ws: Workspace) -> DataFrame:
    best = _best(ws)
    return ws.table("model_scored_lines",
                    lambda: candidates.score_lines(ws.features(), ws.dims(), best.model))


def predict_candidates(spark, base_dir):
    """Trained-model lead time for every line x factory candidate."""
    ws = _ws(spark, base_dir)
    ranked = candidates.rank_candidates(_model_scored(ws))
    return ranked.select("row_id", "factory_id", "factory_name", "shipping_distance_km",
                         "predicted_lead_time_days", "is_current_factory")


def recommend_with_trained_model(spark, base_dir):
    return candidates.recommendations(_model_scored(_ws(spark, base_dir)))


# Segmentation -----------------------------------------------------------------

def _points(ws: Workspace) -> DataFrame:
    table = ws.table("route_points", lambda: segments.route_points(ws.features()).drop("point"))
    return segments.with_point_vector(table)


def _k_search(ws: Workspace):
    return ws.value("k_search_result", lambda: segments.k_search(_points(ws)))


def cluster_k_search(spark, base_dir):
    ws = _ws(spark, base_dir)
    table, _ = _k_search(ws)
    ws._values.setdefault("k_search", table)
    stores.write_report(ws.path("cluster_report"), "clusters", table)
    return table


def cluster_routes(spark, base_dir, k: int | None = None):
    """Route clusters, with the k of the best exact silhouette unless ``k`` is given."""
    ws = _ws(spark, base_dir)
    if k is not None:
        return _labelled_routes(ws, segments.best_kmeans(_points(ws), k))
    table = cluster_k_search(spark, base_dir)
    return _labelled_routes(ws, _k_search(ws)[1][table.where("is_best").first()["k"]])


def _labelled_routes(ws: Workspace, model) -> DataFrame:
    pts = _points(ws)
    assigned = model.transform(pts).select("row_id", "route_cluster")
    feats = ws.features()
    labels = segments.label_clusters(assigned.join(feats.select("row_id", "shipping_efficiency_score"), "row_id"))
    return (feats.select("row_id").join(assigned, "row_id", "left")
            .join(F.broadcast(labels.select("route_cluster", "route_cluster_label")), "route_cluster", "left")
            .select("row_id", "route_cluster", "route_cluster_label"))


def segment_routes(spark, base_dir):
    """Route clusters labelled slow to fast; k is chosen by a silhouette that needs no pairs of lines."""
    ws = _ws(spark, base_dir)
    table, fitted = ws.value("quick_k_search", lambda: segments.quick_k_search(_points(ws)))
    ws._values.setdefault("k_search", table)
    return _labelled_routes(ws, fitted[table.where("is_best").first()["k"]])


def label_clusters(spark, base_dir):
    """Labels of the distance-band clusters (min(floor(km / 1000), 4))."""
    return segments.label_clusters(segments.distance_bands(_ws(spark, base_dir).features()))


def cluster_silhouette(spark, base_dir):
    """Exact silhouette of the distance-band clusters on the route points."""
    ws = _ws(spark, base_dir)
    bands = segments.distance_bands(ws.features()).select("row_id", "route_cluster")
    pts = _points(ws).join(bands, "row_id")
    return segments.silhouettes(pts, ["route_cluster"]).select("points", "clusters", "silhouette")


# Output folders and the whole pipeline --------------------------------------------

def _later_session(spark: SparkSession) -> SparkSession:
    """A session that shares nothing with ``spark`` but the application and its time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


def _clustered_features(ws: Workspace, routes: DataFrame) -> DataFrame:
    return ws.features().join(routes, "row_id", "left")


def store_clustered_features(spark, base_dir, output: str | None = None):
    """Publish the feature table with its route clusters in ``output`` and read it as a later session does."""
    ws = _ws(spark, base_dir)
    output = output or ws.path("published")
    OutputFolder(spark, output).publish_table("features", _clustered_features(ws, cluster_routes(spark, base_dir)))
    return OutputFolder(_later_session(spark), output).table("features")


def load_ml_reports(spark, base_dir, output: str | None = None):
    """Publish the cluster report and the model comparison in ``output`` and read both as a later session does."""
    ws = _ws(spark, base_dir)
    output = output or ws.path("published")
    folder = OutputFolder(spark, output)
    folder.publish_table("clusters", cluster_k_search(spark, base_dir))
    folder.publish_table("models", train_and_select_model(spark, base_dir))
    return ml_reports(_later_session(spark), output)


def batch_refresh(spark, base_dir, output: str | None = None, run: str | None = None):
    """Load, audit, clean, build features, segment, train and select, persist.

    Publishes the tables ``audit``, ``clusters``, ``features`` (with the route cluster
    of every line) and ``models``, and the selected ``model``, in the output folder, by
    default in the workspace.  A refresh that was stopped continues when it is started
    again with the same ``run``: steps it finished are not done again.  Returns one row
    per artifact with its location and row count.
    """
    ws = _ws(spark, base_dir)
    folder = OutputFolder(spark, output or ws.path("refresh"))
    run = run or uuid.uuid4().hex

    def segments_report() -> DataFrame:
        segment_routes(spark, base_dir)
        return ws.value("quick_k_search", lambda: None)[0]

    def save_best(place: str) -> int:
        best = _best(ws)
        models.save_model(best.model, best.name, place)
        return 1

    steps = {
        "audit": lambda: folder.publish_table("audit", data_quality_audit(spark, base_dir), run),
        "clusters": lambda: folder.publish_table("clusters", segments_report(), run),
        "features": lambda: folder.publish_table("features", _clustered_features(ws, segment_routes(spark, base_dir)), run),
        "models": lambda: folder.publish_table("models", train_and_select_model(spark, base_dir), run),
        "model": lambda: folder.publish("model", save_best, run),
    }
    for name, step in steps.items():
        if not folder.latest(name, run):
            step()
    done = folder.register().where(F.col("run") == run)
    return done.select(F.col("name").alias("artifact"), F.col("place").alias("location"), "rows")
