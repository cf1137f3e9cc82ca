"""Named jobs that judge forecasts and models beyond one score, each
``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.names import quoted
from panelcast.models import linear
from panelcast.models.base import FittedModel, predictions
from panelcast.models.registry import NAMES, fit_named
from panelcast.operators import forecasts as fc
from panelcast.operators import portfolio as pf
from panelcast.operators import reconcile as rc
from panelcast.operators.metrics import accuracy_tests, r2_oos
from panelcast.operators.panel import by_id, end_date_filter
from panelcast.plans.common import PanelConfig, prepared_panel, raw_clean_panel, table
from panelcast.plans.evaluate import aligned_forecasts
from panelcast.plans.jobs_forecasts import ALIGNED_STAGES_SQL, portfolio_stages_sql
from panelcast.plans.train import split_prepared
from panelcast.session import ensure_checkpoint_dir, new_run_dir
from panelcast.streaming.scoreboard import follow_forecasts, scoreboard

TARGET, LABEL = "ret_c2c", "ret_next"
ALPHAS = (0.0001, 0.001, 0.01, 0.1)


def _outside(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    read = lambda name: spark.read.parquet(table(data_dir, name))
    return read("ext_forecasts"), read("id_map"), raw_clean_panel(spark, data_dir)


def _names(forecasts: DataFrame) -> list[str]:
    return sorted(r.model for r in forecasts.select("model").distinct().collect())


def forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All outside models blended into one, each judged on the entities and months that all forecast."""
    raw, id_map, panel = _outside(spark, data_dir)
    models = _names(raw)
    ensure_checkpoint_dir(spark)
    rows = fc.blend_forecasts(aligned_forecasts(raw, id_map, panel, [TARGET]), models, TARGET).checkpoint(eager=True)
    curves = pf.backtest_curves(rows, TARGET)
    last = curves.groupBy("model").agg(*[
        F.max_by(F.when(F.col("type") == leg, F.col("net_value")), F.when(F.col("type") == leg, F.col("date"))).alias(f"{leg}_net_value")
        for leg in (pf.LONG, pf.SHORT)])
    counts = rows.groupBy("model").agg(F.count("*").alias("common_pairs"))
    every = spark.createDataFrame([(m,) for m in [*models, "blend"]], "model string")
    found = every.join(counts, "model", "left").join(r2_oos(rows, TARGET), "model", "left").join(last, "model", "left")
    return found.na.fill(0, ["common_pairs"]).select("model", "common_pairs", "r2_oos", "long_net_value", "short_net_value")


def forecast_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What of a delivery can be scored, what can't and why, and what it lacks.

    Rows that can't be used are written to ``quarantine`` and entities without a
    forecast to ``missing``, under ``out_dir`` or a folder of this run's own.
    """
    raw, id_map, panel = _outside(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "forecast_reconciliation")
    ensure_checkpoint_dir(spark)
    stamped = rc.forecast_status(raw, id_map, panel).checkpoint(eager=True)
    stamped.where(F.col("status") != rc.USABLE).write.partitionBy("status").parquet(f"{out_dir}/quarantine")
    missing = rc.missing_forecasts(stamped, panel)
    missing.write.parquet(f"{out_dir}/missing")
    return rc.status_counts(stamped, spark.read.schema(missing.schema).parquet(f"{out_dir}/missing"))


def portfolio_performance(spark: SparkSession, data_dir: str, threshold: int = pf.THRESHOLD) -> DataFrame:
    """Return, risk and turnover of each outside model's portfolios of entities that the panel holds."""
    raw, id_map, panel = _outside(spark, data_dir)
    held = aligned_forecasts(raw, id_map, panel.withColumn("held", F.lit(True)), [TARGET, "held"]).where("held").drop("held")
    ensure_checkpoint_dir(spark)
    return pf.performance(pf.portfolio_weights(held, threshold=threshold).checkpoint(eager=True), TARGET)


def forecast_accuracy_test(spark: SparkSession, data_dir: str, names: Sequence[str] = ("OLS", "OLS3")) -> DataFrame:
    """Whether one model forecasts returns better than another, own and outside models alike."""
    raw, id_map, panel = _outside(spark, data_dir)
    config = PanelConfig()
    prepared, features = prepared_panel(spark, data_dir, config)
    train, test = split_prepared(prepared)
    own = reduce(DataFrame.unionByName, [predictions(fit_named(n, train, test, features), test) for n in names])
    # An own forecast made at one date is about the entity's next row.
    following = end_date_filter(panel, config.end_date).select("id", "date", F.lead("date").over(by_id().orderBy("date")).alias("next"))
    own = own.join(following, ["id", "date"]).where("next IS NOT NULL").select("model", "id", F.col("next").alias("date"), "pred")
    outside = fc.id_mapping_join(fc.forecast_mean(fc.forecast_keys(raw)), id_map).select("model", "id", "date", "pred")
    usable = own.unionByName(outside).where("id IS NOT NULL AND pred IS NOT NULL AND NOT isnan(pred) AND abs(pred) < double('inf')")
    one = usable.groupBy("model", "id", "date").agg(F.avg("pred").alias("pred"))
    return accuracy_tests(one.join(panel.select("id", "date", TARGET), ["id", "date"]), [*names, *_names(raw)], TARGET)


def _linear(model: FittedModel) -> Column:
    """The forecast of a linear model as one expression."""
    return sum((F.lit(c) * F.col(quoted(f)) for f, c in model.importance.items() if c), F.lit(model.info["intercept"]))


def penalty_validation(spark: SparkSession, data_dir: str, alphas: Sequence[float] = ALPHAS, valid_from: str = "2017-03-31",
                       test_from: str = PanelConfig.split_date) -> DataFrame:
    """Lasso and elastic net with the penalty that forecasts the months before the test period best.

    Each penalty is fitted on months up to ``valid_from`` and judged on those up to
    ``test_from``; no later month plays a part. The best one is fitted again on all
    months up to ``test_from`` and scored once on the test months. Errors within a
    millionth of the smallest tie, and the largest penalty among them wins.
    """
    fits = {"Lasso": linear.lasso, "Enet": linear.elastic_net}
    config = PanelConfig(end_date=test_from, split_date=valid_from, scale_on_train_only=True)
    prepared, features = prepared_panel(spark, data_dir, config)
    train, valid = split_prepared(prepared)
    train = train.persist()
    models = {(name, a): fit(train, features, LABEL, name, alpha=a) for name, fit in fits.items() for a in alphas}
    train.unpersist()
    errors = valid.agg(*[F.avg((F.col(LABEL) - _linear(m)) ** 2).alias(f"e{i}") for i, m in enumerate(models.values())]).first()
    errors = dict(zip(models, errors))
    prepared, features = prepared_panel(spark, data_dir, PanelConfig(split_date=test_from, scale_on_train_only=True))
    train, test = split_prepared(prepared)
    chosen = {}
    for name, fit in fits.items():
        known = {a: errors[name, a] for a in alphas if errors[name, a] is not None}
        if known:
            best = max(a for a, e in known.items() if e <= min(known.values()) * (1 + 1e-6))
            score = r2_oos(predictions(fit(train, features, LABEL, name, alpha=best), test), LABEL).first()
            chosen[name, best] = score and score["r2_oos"]
    rows = [(*key, error, key in chosen, chosen.get(key)) for key, error in errors.items()]
    return spark.createDataFrame(rows, "model string, alpha double, validation_mse double, chosen boolean, r2_oos double")


def knockout_scores(model: FittedModel, test: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """How much the model's R2 over ``test`` falls when one feature is 0, its mean, on every row.

    All features are tried in one pass. Those that the model doesn't use have a drop of 0.
    """
    used = [f for f in features if model.importance.get(f)]
    out = F.lit(None).cast("string")
    tried = test.withColumn("_out", F.explode(F.array(out, *map(F.lit, used))))
    kept = [F.when(F.col("_out").eqNullSafe(F.lit(f)), 0.0).otherwise(F.col(quoted(f))).alias(f) for f in features]
    scores = r2_oos(model.predict(tried.select("_out", label, *kept)), label, by=("_out",)).collect()
    r2 = {r["_out"]: r["r2_oos"] for r in scores}
    base = r2.get(None)
    rows = [(model.name, f, base, None if base is None else base - r2.get(f, base)) for f in features]
    return test.sparkSession.createDataFrame(rows, "model string, feature string, r2_oos double, r2_drop double")


def knockout_importance(spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(NAMES)) -> DataFrame:
    """Feature importance on one scale for all named models: the fall of R2 without the feature."""
    prepared, features = prepared_panel(spark, data_dir)
    train, test = split_prepared(prepared)
    return reduce(DataFrame.unionByName, [knockout_scores(fit_named(n, train, test, features), test, features) for n in names])


def live_scoreboard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly and running R2 of outside models, from their forecasts read as a stream.

    With ``root`` a scoreboard kept there goes on where its last run stopped.
    """
    raw, id_map, panel = _outside(spark, data_dir)
    root = root or new_run_dir(spark, "live_scoreboard")
    # A pattern, since a stream's plain path must be a folder and the table may be one file.
    arriving = spark.readStream.schema(raw.schema).parquet(table(data_dir, "{ext_forecasts}"))
    follow_forecasts(arriving, root, id_map, panel, TARGET).awaitTermination()
    return scoreboard(spark, root)


# The same results in SQL (DuckDB) ------------------------------------------

_R2 = """1.0 - sum(CASE WHEN ret_c2c IS NOT NULL AND pred IS NOT NULL THEN (ret_c2c - pred) ^ 2 END)
         / nullif(sum(ret_c2c ^ 2), 0.0)"""

FORECAST_BLEND_SQL = f"""{ALIGNED_STAGES_SQL},
finite AS (SELECT * FROM aligned WHERE pred IS NOT NULL AND isfinite(pred)),
pairs AS (
  SELECT stock, date, min(id) AS id, min(ret_c2c) AS ret_c2c, avg(pred) AS pred FROM finite GROUP BY stock, date
  HAVING count(*) = (SELECT count(DISTINCT model) FROM ext_forecasts)),
judged AS (
  SELECT f.model, f.stock, f.id, f.date, f.pred, f.ret_c2c FROM finite f SEMI JOIN pairs p ON f.stock = p.stock AND f.date = p.date
  UNION ALL SELECT 'blend', stock, id, date, pred, ret_c2c FROM pairs),
{portfolio_stages_sql("judged")},
names AS (SELECT DISTINCT model FROM ext_forecasts UNION SELECT 'blend'),
scores AS (SELECT model, count(*) AS n, {_R2} AS r2_oos FROM judged GROUP BY model),
last AS (
  SELECT model, arg_max(net_value, date) FILTER (type = 'long') AS long_net_value,
         arg_max(net_value, date) FILTER (type = 'short') AS short_net_value
  FROM curves GROUP BY model)
SELECT model, coalesce(n, 0) AS common_pairs, r2_oos, long_net_value, short_net_value
FROM names LEFT JOIN scores USING (model) LEFT JOIN last USING (model)"""

FORECAST_RECONCILIATION_SQL = f"""{ALIGNED_STAGES_SQL},
parts AS (
  SELECT *, CASE WHEN regexp_full_match(month, '\\s*[+-]?\\d+\\s*') THEN try_cast(trim(month) AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(day, '\\s*[+-]?\\d+\\s*') THEN try_cast(trim(day) AS INTEGER) END AS d
  FROM ext_forecasts),
dated AS (SELECT *, try_cast(printf('%04d-%02d-%02d', year, m, d) AS DATE) AS date FROM parts),
stamped AS (
  SELECT f.model, f.stock, i.id, f.date,
         CASE WHEN f.year IS NULL OR f.m IS NULL OR f.d IS NULL OR f.date IS NULL THEN 'bad_date'
              WHEN f.pred IS NULL OR NOT isfinite(f.pred) THEN 'no_pred'
              WHEN i.id IS NULL THEN 'unknown_code'
              WHEN f.date NOT IN (SELECT date FROM clean) THEN 'off_calendar'
              WHEN c.id IS NULL THEN 'no_panel_row' ELSE 'usable' END AS status
  FROM dated f LEFT JOIN id_map i ON i.source_id = f.stock LEFT JOIN clean c ON c.id = i.id AND c.date = f.date),
usable AS (SELECT DISTINCT model, id, date FROM stamped WHERE status = 'usable'),
missing AS (
  SELECT model, c.id, date FROM clean c JOIN (SELECT DISTINCT model, date FROM usable) USING (date)
  ANTI JOIN usable u USING (model, id, date)),
found AS (
  SELECT model, status, count(*) AS n, count(DISTINCT stock) AS e FROM stamped GROUP BY model, status
  UNION ALL SELECT model, 'missing', count(*), count(DISTINCT id) FROM missing GROUP BY model),
every AS (
  SELECT DISTINCT model, unnest(['bad_date', 'no_pred', 'unknown_code', 'off_calendar', 'no_panel_row', 'usable', 'missing']) AS status
  FROM ext_forecasts)
SELECT model, status, coalesce(n, 0) AS row_count, coalesce(e, 0) AS entities FROM every LEFT JOIN found USING (model, status)"""

PORTFOLIO_PERFORMANCE_SQL = f"""{ALIGNED_STAGES_SQL},
held AS (SELECT a.* FROM aligned a SEMI JOIN clean c ON a.id = c.id AND a.date = c.date),
{portfolio_stages_sql("held")},
typed AS (
  SELECT model, stock, date, ret_c2c, unnest(['long', 'short', 'spread']) AS type,
         unnest([long_weight, short_weight, long_weight + short_weight]) AS weight FROM weights),
monthly AS (SELECT model, type, date, coalesce(sum(weight * ret_c2c), 0.0) AS ret FROM typed GROUP BY ALL),
steps AS (SELECT model, type, date, lag(date) OVER (PARTITION BY model, type ORDER BY date) AS prev FROM monthly),
changes AS (
  SELECT s.model, s.type, s.date, t.stock, sum(CASE WHEN t.date = s.date THEN weight ELSE -weight END) AS change
  FROM steps s JOIN typed t ON t.model = s.model AND t.type = s.type AND t.date IN (s.date, s.prev)
  WHERE s.prev IS NOT NULL GROUP BY ALL),
turned AS (SELECT model, type, sum(abs(change)) / count(DISTINCT date) AS turnover FROM changes GROUP BY model, type),
returns AS (
  SELECT model, type, count(*) AS months, avg(ret) AS mean_return, nullif(stddev_samp(ret), 0.0) AS deviation
  FROM monthly GROUP BY model, type)
SELECT model, type, months, mean_return, sqrt(12) * mean_return / deviation AS sharpe, turnover,
       mean_return / nullif(turnover, 0.0) AS break_even_cost
FROM returns LEFT JOIN turned USING (model, type)"""

LIVE_SCOREBOARD_SQL = f"""{ALIGNED_STAGES_SQL},
months AS (
  SELECT model, date, count(pred) AS forecasts, coalesce(sum((ret_c2c - pred) ^ 2), 0.0) AS sse, sum(ret_c2c ^ 2) AS sst
  FROM aligned WHERE ret_c2c IS NOT NULL GROUP BY model, date)
SELECT model, date, forecasts, 1.0 - sse / nullif(sst, 0.0) AS r2_month,
       1.0 - sum(sse) OVER w / nullif(sum(sst) OVER w, 0.0) AS r2_to_date
FROM months WINDOW w AS (PARTITION BY model ORDER BY date)"""
