"""Jobs over the run-to-failure telemetry history.

Each job takes a session and the folder holding the tables and returns a
DataFrame; fitted parameters travel with the rows they score.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.weibull import SHIFTED_EXPONENTIAL, WEIBULL, conditional_failure
from fleetlife.operators import curves, failures, quality, scoring
from fleetlife.operators.fitting import (
    WeibullFit,
    fit_weibull_2p,
    fit_weibull_models,
)
from fleetlife.operators.scoring import FleetModel
from fleetlife.session import new_run_dir
from fleetlife.sources.outputs import export_scores
from fleetlife.sources.tables import read_history
from fleetlife.sources.topics import publish_telemetry as publish_records, telemetry_records


# Parameters of the fixed-model scoring jobs when none are given: an easy
# model to check by hand (alpha 100, beta 2, location 100).
CHECK_ALPHA = 100.0
CHECK_BETA = 2.0
CHECK_GAMMA = 100.0


def history_lifetimes(history: DataFrame) -> DataFrame:
    """The history's failure lifetimes as a bag (column ``lifetime``)."""
    return failures.failure_lifetimes(history)


def fit_history(spark: SparkSession, data_dir: str) -> tuple[WeibullFit, WeibullFit]:
    """2P and 3P fits of the history's failure lifetimes."""
    return fit_weibull_models(history_lifetimes(read_history(spark, data_dir)))


def failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure readings of the history: id, cycle, rul = 0 (repeats kept)."""
    return failures.failure_events(read_history(spark, data_dir))


def _fit_row(spark: SparkSession, fit: WeibullFit, with_gamma: bool) -> DataFrame:
    if with_gamma:
        return spark.createDataFrame(
            [(fit.n, fit.alpha, fit.beta, fit.gamma, fit.loglik, fit.status)],
            "n bigint, alpha double, beta double, gamma double, loglik double, fit_status string",
        )
    return spark.createDataFrame(
        [(fit.n, fit.n_distinct, fit.alpha, fit.beta, fit.loglik, fit.status)],
        "n bigint, n_distinct bigint, alpha double, beta double, loglik double, fit_status string",
    )


def fit_weibull_2p_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood 2P fit of the history's failure lifetimes (one row)."""
    fit = fit_weibull_2p(history_lifetimes(read_history(spark, data_dir)))
    return _fit_row(spark, fit, with_gamma=False)


def fit_weibull_3p_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood 3P fit of the history's failure lifetimes (one row)."""
    _, fit3 = fit_history(spark, data_dir)
    return _fit_row(spark, fit3, with_gamma=True)


def train_and_score_history(spark: SparkSession, data_dir: str, lifetimes: DataFrame | None = None) -> DataFrame:
    """Training output without side effects: the history scored with its 2P fit.

    ``lifetimes`` are the history's failure lifetimes where they are stored already.
    """
    history = read_history(spark, data_dir)
    fit2 = fit_weibull_2p(history_lifetimes(history) if lifetimes is None else lifetimes)
    return scoring.train_and_score(history, fit2)


def batch_training_job(
    spark: SparkSession, data_dir: str, output: str | None = None, lifetimes: DataFrame | None = None
) -> DataFrame:
    """Batch training: fit the 2P model on the history and score every reading.

    The scored rows are written as CSV with header (to ``output``, or a new
    folder under the checkpoint root) and the 20 most recent are printed.
    """
    scored = train_and_score_history(spark, data_dir, lifetimes)
    path = output or new_run_dir(spark, "batch_training") + "/scores"
    export_scores(scored, path)
    scoring.latest_readings(scored).show(20, truncate=False)
    return scored


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 scored training rows with the highest id, then cycle."""
    return scoring.latest_readings(train_and_score_history(spark, data_dir))


def _report(spark: SparkSession, data_dir: str, formula: str) -> DataFrame:
    history = read_history(spark, data_dir)
    fit2, fit3 = fit_weibull_models(history_lifetimes(history))
    return scoring.health_report(history, FleetModel.from_fits(fit2, fit3), formula=formula, keep=[])


def health_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history reading scored with both fitted models (Weibull 3P form)."""
    return _report(spark, data_dir, WEIBULL)


def health_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history report with the shifted-exponential 3P form driving status."""
    return _report(spark, data_dir, SHIFTED_EXPONENTIAL)


def score_failure_2p(spark: SparkSession, data_dir: str, alpha: float = CHECK_ALPHA, beta: float = CHECK_BETA) -> DataFrame:
    """2P failure probability of every history reading for a given model."""
    h = read_history(spark, data_dir).select("id", "cycle")
    return scoring.score_failure_2p(h, alpha, beta)


def score_failure_3p(
    spark: SparkSession,
    data_dir: str,
    alpha: float = CHECK_ALPHA,
    beta: float = CHECK_BETA,
    gamma: float = CHECK_GAMMA,
) -> DataFrame:
    """Textbook 3P Weibull failure probability of every history reading."""
    h = read_history(spark, data_dir).select("id", "cycle")
    return scoring.score_failure_3p(h, alpha, beta, gamma, WEIBULL)


def score_failure_3p_as_written(
    spark: SparkSession,
    data_dir: str,
    alpha: float = CHECK_ALPHA,
    beta: float = CHECK_BETA,
    gamma: float = CHECK_GAMMA,
) -> DataFrame:
    """Shifted-exponential 3P probability of every history reading."""
    h = read_history(spark, data_dir).select("id", "cycle")
    return scoring.score_failure_3p(h, alpha, beta, gamma, SHIFTED_EXPONENTIAL)


def score_density_3p(
    spark: SparkSession,
    data_dir: str,
    alpha: float = CHECK_ALPHA,
    beta: float = CHECK_BETA,
    gamma: float = CHECK_GAMMA,
) -> DataFrame:
    """3P Weibull failure density of every history reading."""
    h = read_history(spark, data_dir).select("id", "cycle")
    return scoring.score_density_3p(h, alpha, beta, gamma)


CHECK_MODEL = FleetModel(CHECK_ALPHA, CHECK_BETA, CHECK_ALPHA, CHECK_BETA, CHECK_GAMMA)


def estimate_rul(spark: SparkSession, data_dir: str, model: FleetModel = CHECK_MODEL) -> DataFrame:
    """Remaining-life estimates (truncated MTTF minus cycle) for both models."""
    h = read_history(spark, data_dir).select("id", "cycle")
    return scoring.estimate_rul(h, model)


def relative_error(spark: SparkSession, data_dir: str, model: FleetModel = CHECK_MODEL) -> DataFrame:
    """Per reading, each model's MTTF error relative to the true lifetime."""
    h = read_history(spark, data_dir).select("id", "cycle", "max_cycle")
    return scoring.with_relative_error(h, model)


def conditional_failure_risk(spark: SparkSession, data_dir: str, horizon: int = 20) -> DataFrame:
    """Per history reading, the chance of failing within the next ``horizon``
    cycles given the engine has run this long, under both fitted models."""
    history = read_history(spark, data_dir)
    fit2, fit3 = fit_weibull_models(history_lifetimes(history))
    cycle = F.col("cycle")
    return history.select(
        "id",
        "cycle",
        F.lit(int(horizon)).alias("horizon"),
        conditional_failure(cycle, horizon, fit2.alpha, fit2.beta, 0.0).alias("p_fail_within_2p"),
        conditional_failure(cycle, horizon, fit3.alpha, fit3.beta, fit3.gamma).alias("p_fail_within_3p"),
    )


def mttf_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and truncated mean time to failure of both fitted models."""
    fit2, fit3 = fit_history(spark, data_dir)
    model = FleetModel.from_fits(fit2, fit3)
    e2, e3 = scoring.mttf_exact_columns(model)
    t2, t3 = scoring.mttf_columns(model)
    return spark.range(1).select(
        *model.columns(),
        e2.alias("mttf_2p_exact"),
        e3.alias("mttf_3p_exact"),
        t2.alias("mttf_2p"),
        t3.alias("mttf_3p"),
    )


def model_curves_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival, density and hazard of both fitted models at cycles 1..max lifetime."""
    history = read_history(spark, data_dir)
    life = history_lifetimes(history)
    fit2, fit3 = fit_weibull_models(life)
    last = life.agg(F.max("lifetime")).first()[0]
    grid = curves.cycle_grid(spark, None if last is None else int(last))
    return curves.model_curves(grid, FleetModel.from_fits(fit2, fit3))


def history_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and engine counts of the defects that change what the fit sees."""
    return quality.history_quality_checks(read_history(spark, data_dir))


def publish_telemetry(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Publish the history to the telemetry topic, one JSON message per reading.

    Without a ``sink`` the records go to a new topic folder under the
    checkpoint root; the published records are returned.
    """
    path = sink or new_run_dir(spark, "telemetry_topic")
    publish_records(read_history(spark, data_dir), path)
    if path.startswith("kafka://"):
        return telemetry_records(read_history(spark, data_dir))
    return spark.read.parquet(path).select("topic", "msg_partition", "msg_key", "msg_value")

