"""Forecasting jobs: tree models, boosting curves, cross-validation, grid search, bagging,
schedules, per-segment and global forecasts, learning curves and model explanations.

All of them start from one model frame (the feature table, one row per reading, nulls filled
with training means) with a time holdout: the last fifth of labelled rows in time order. The
frame is checkpointed before repeated fits so a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns
from panelcast.functions.events import SEGMENT_COUNTDOWNS, null_pattern_segment
from panelcast.operators import linear as L
from panelcast.operators import ml as ML
from panelcast.operators import transforms as T
from panelcast.operators import trees as R
from panelcast.operators.cleaning import COUNTDOWNS, LABEL
from panelcast.operators.joins import enrich_exact
from panelcast.operators.splits import contiguous_fold, time_role, uniform_hash
from panelcast.operators.windows import ordinal
from panelcast.plans.common import clean, with_ride_attributes
from panelcast.plans.covariates import feature_table
from panelcast.session import cut_lineage, store, store_by_key
from panelcast.sources.sinks import export_predictions, write_partitioned
from panelcast.sources.tables import read_weather

MODEL_FEATURES = ["current_wait_time", "hour_centered", "weekday", "year_offset", "holiday_score", "is_hot_ride",
                  "has_downtime", "capacity_normalized", "time_to_next_event", "weather_comfort"]
METRICS_SCHEMA = "model string, split string, n bigint, mae double, rmse double, r2 double"


def _rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    clean_rows = [tuple(v.item() if isinstance(v, np.generic) else v for v in r) for r in rows]
    return spark.createDataFrame(clean_rows, schema)


def model_frame(spark: SparkSession, table_dir: str, features=MODEL_FEATURES) -> DataFrame:
    """One row per reading: the feature table's features (averaged over repeated weather rows),
    the label, and nulls filled with training means."""
    ft = feature_table(spark, table_dir, one_row_each=True)
    # Read again by the means below and by the time split, position and fold passes of the models.
    g = store(ft.select("reading_id", "observed_at", "ride", "label", *[F.col(f).cast("double").alias(f) for f in features]))
    means = T.fit_means(g.filter(F.col("label").isNotNull()), features)
    return g.fillna({f: (v if v is not None else 0.0) for f, v in means.items()})


def with_time_roles(df: DataFrame, test_size: float = 0.2) -> DataFrame:
    """role = 'train' for the first (1 - test_size) of labelled rows in time order, 'test' for
    the rest, 'score' for unlabelled rows."""
    known = F.col("label").isNotNull()
    return df.withColumn("role", F.when(known, time_role(df.filter(known), test_size)).otherwise("score"))


def prepared(spark: SparkSession, table_dir: str, features=MODEL_FEATURES) -> DataFrame:
    """Model frame with time roles and an assembled feature vector, checkpointed."""
    df = ML.assemble(with_time_roles(model_frame(spark, table_dir, features)), features)
    return cut_lineage(df)


def _report(spark: SparkSession, df: DataFrame, estimator, name: str) -> DataFrame:
    train = df.filter(F.col("role") == "train")
    model = estimator.fit(train)
    scored = model.transform(df.filter(F.col("role").isin("train", "test")))
    mean = train.agg(F.avg("label")).first()[0]
    a = scored.groupBy(F.col("role").alias("split")).agg(*ML.metric_aggs()).withColumn("model", F.lit(name))
    b = scored.withColumn("prediction", F.lit(mean)).groupBy(F.col("role").alias("split")).agg(
        *ML.metric_aggs()).withColumn("model", F.lit("training_mean"))
    return a.unionByName(b).select("model", "split", "n", "mae", "rmse", "r2")


def decision_tree(spark: SparkSession, table_dir: str, most_leaves: int = 1450) -> DataFrame:
    """Errors of a regression tree of at most ``most_leaves`` leaves on training and holdout readings,
    beside those of the training mean. The split that lowers the squared error most is always made next."""
    df = cut_lineage(with_time_roles(model_frame(spark, table_dir)).filter("role <> 'score'"))
    train = df.filter("role = 'train'")
    binning = R.fit_bins(train, MODEL_FEATURES)
    frame = store(R.binned(df, binning, "reading_id", "label", (F.col("role") == "test").cast("int")))
    tree = R.grow_on_spark(frame.filter("group = 0"), 1, binning.count, R.Settings(trees=1, depth=40, most_leaves=most_leaves))
    mean = train.agg(F.avg("label")).first()[0]
    split = F.when(F.col("group") == 1, "test").otherwise("train").alias("split")
    made = R.predict_on_spark(frame.withColumn("group", F.lit(0)), tree).select("id", "y", F.col("y_pred").alias("tree"))
    scored = frame.select("id", split).join(made, "id").select("split", F.col("y").alias("label"), F.explode(F.create_map(
        F.lit("decision_tree"), "tree", F.lit("training_mean"), F.lit(mean))).alias("model", "prediction"))
    return scored.groupBy("model", "split").agg(*ML.metric_aggs()).select("model", "split", "n", "mae", "rmse", "r2")


def random_forest(spark: SparkSession, table_dir: str, trees: int = 50, depth: int = 8) -> DataFrame:
    """Forest of bootstrapped trees: train and holdout metrics beside the training mean's."""
    return _report(spark, prepared(spark, table_dir), ML.forest(trees, depth), "random_forest")


def gradient_boosting(spark: SparkSession, table_dir: str, preset: str = "boosting_100") -> DataFrame:
    """Squared-loss boosted trees with a named preset: train and holdout metrics."""
    return _report(spark, prepared(spark, table_dir), ML.gbt(ML.BOOST_PRESETS[preset]), f"boosting_{preset}")


def boosting_curve(spark: SparkSession, table_dir: str, preset: str = "boosting_100") -> DataFrame:
    """RMSE after each boosting round on the training rows and on the time holdout."""
    df = prepared(spark, table_dir)
    model = ML.gbt(ML.BOOST_PRESETS[preset]).fit(df.filter(F.col("role") == "train"))
    tr = model.evaluateEachIteration(df.filter(F.col("role") == "train"), "squared")
    te = model.evaluateEachIteration(df.filter(F.col("role") == "test"), "squared")
    rows = [(i + 1, math.sqrt(a), math.sqrt(b)) for i, (a, b) in enumerate(zip(tr, te))]
    return _rows(spark, rows, "round int, train_rmse double, holdout_rmse double")


RIDE_FOREST = R.Settings(trees=50, depth=8, sample="bootstrap")


def tree_importance(spark: SparkSession, table_dir: str, settings: R.Settings = RIDE_FOREST, top: int = 5,
                    min_rows: int = 50) -> DataFrame:
    """Impurity importance of a forest fitted per ride (rides with over ``min_rows`` labelled readings):
    the ``top`` features of each ride. All rides' forests are grown in the same few jobs."""
    feats = [f for f in MODEL_FEATURES if f != "is_hot_ride"]
    df = cut_lineage(model_frame(spark, table_dir).filter(F.col("label").isNotNull()))
    rides = numbered(df.groupBy("ride").count().filter(F.col("count") > min_rows), ["ride"])
    binning = R.fit_bins(df, feats, 32)
    frame = R.binned(df.join(rides, "ride"), binning, "reading_id", "label", F.col("group"))
    nodes = R.grow_per_group(frame, binning.count, settings).select(
        F.col("grp").alias("group"), F.explode(F.arrays_zip("feature", "gain")).alias("node"))
    gains = nodes.filter("node.feature >= 0").groupBy("group", "node.feature").agg(F.sum("node.gain").alias("gain"))
    names = F.array(*[F.lit(f) for f in feats])
    w = Window.partitionBy("ride")
    return (gains.join(rides, "group").select("ride", F.get(names, F.col("feature")).alias("feature"),
                                              (F.col("gain") / F.sum("gain").over(w)).alias("importance"))
            .withColumn("rank", F.row_number().over(w.orderBy(F.desc("importance"), "feature"))).filter(F.col("rank") <= top))


def numbered(groups: DataFrame, keys: list[str]) -> DataFrame:
    """The keys with a ``group`` number from 0. The table has a row per group, so one window over it is small."""
    return cut_lineage(groups.select(*keys, (F.row_number().over(Window.orderBy(*keys)) - 1).cast("int").alias("group")))


def _linear_frame(spark: SparkSession, table_dir: str) -> tuple[DataFrame, list[str]]:
    df = with_time_roles(model_frame(spark, table_dir))
    return cut_lineage(df), list(MODEL_FEATURES)


def elastic_net(spark: SparkSession, table_dir: str, folds: int = 5) -> DataFrame:
    """Lasso and elastic net on unit-variance inputs, alpha from 25 log-spaced values in
    [1e-3, 1e3] and mixing ratio from {0.1, 0.5, 0.9, 1}, chosen by 5-fold CV in time order.

    Fold sums are additive, so the whole path (100 settings x 5 folds) needs one aggregation; each
    fold's error follows from its own sums."""
    df, feats = _linear_frame(spark, table_dir)
    train = df.filter(F.col("label").isNotNull())
    sd = {f: s for f, (_, s) in T.fit_moments(train, feats, sample=False).items()}
    scaled = train.select("reading_id", "observed_at", "label",
                          *[(F.col(f) / F.lit(sd[f] if sd[f] else 1.0)).alias(f) for f in feats])
    n = scaled.count()
    pos = ordinal(scaled, ["observed_at", "reading_id"], out="_pos")
    pos = pos.withColumn("fold", contiguous_fold(F.col("_pos"), n, folds))
    sums = ML.fold_sums(pos, feats, "label", "fold")
    rows = []
    for ratio in (0.1, 0.5, 0.9, 1.0):
        for alpha in ML.log_grid(1e-3, 1e3, 25):
            mses = []
            for f in sorted(sums):
                m = ML.sums_to_moments(feats + ["label"], [sums[g] for g in sums if g != f])
                b0, w = L.solve_lasso(m, alpha, ratio, iters=500, tol=1e-9)
                mses.append(ML.sse_from_sums(sums[f], b0, w) / sums[f]["n"])
            rows.append((ratio, alpha, math.sqrt(float(np.mean(mses)))))
    best = min(range(len(rows)), key=lambda i: (rows[i][2], i))
    return _rows(spark, [(r[0], r[1], r[2], i == best) for i, r in enumerate(rows)],
                 "l1_ratio double, alpha double, cv_rmse double, chosen boolean")


# Linear members of the cross-validated family: (name, alpha, l1 ratio); alpha 0 is least squares.
LINEAR_MODELS = [("linear", 0.0, None), ("ridge", 1.0, 0.0), ("lasso", 0.1, 1.0), ("elastic_net", 0.1, 0.5)]


def _solve_linear(m: L.Moments, alpha: float, ratio):
    if ratio is None:
        return L.solve_ridge(m, 0.0)
    if ratio == 0.0:
        return L.solve_ridge(m, alpha * m.n)
    return L.solve_lasso(m, alpha, ratio, iters=1000, tol=1e-10)


def cross_validate(spark: SparkSession, table_dir: str, folds: int = 5, repeats: int = 2, seed: int = 42) -> DataFrame:
    """Linear, ridge, lasso, elastic net, forest and boosting scored by 5-fold CV repeated twice
    with seeded shuffles on the first 80 % (time order) of training rows, and on the last 20 %
    after a refit on that 80 %. Metrics rmse, mae, r2: CV mean, population std, holdout, and a rank
    by holdout rmse."""
    df = prepared(spark, table_dir)
    feats = list(MODEL_FEATURES)
    part = df.filter(F.col("role") == "train")
    n = part.count()
    for r in range(repeats):
        u = uniform_hash(F.col("reading_id"), seed + r, "fold")
        part = part.withColumn(f"_u{r}", u)
        part = ordinal(part, [f"_u{r}", "reading_id"], buckets=[F.floor(F.col(f"_u{r}") * 1024)], out=f"_p{r}")
        part = part.withColumn(f"fold{r}", contiguous_fold(F.col(f"_p{r}"), n, folds))
    part = cut_lineage(part)
    hold = df.filter(F.col("role") == "test")
    results: dict[tuple[str, str], list[float]] = {}
    holdout: dict[tuple[str, str], float] = {}
    # Linear family: fold sums give every fold's coefficients; errors need one pass over rows.
    coef_rows = []
    for r in range(repeats):
        sums = ML.fold_sums(part, feats, "label", f"fold{r}")
        for f in sorted(sums):
            m = ML.sums_to_moments(feats + ["label"], [sums[g] for g in sums if g != f])
            for name, alpha, ratio in LINEAR_MODELS:
                b0, w = _solve_linear(m, alpha, ratio)
                coef_rows.append((name, r, f, float(b0), [float(x) for x in w]))
    coefs = spark.createDataFrame(coef_rows, "model string, rep int, fold int, b0 double, w array<double>")
    long = part.select("label", *feats, F.explode(F.array(*[F.struct(F.lit(r).alias("rep"),
                                                                   F.col(f"fold{r}").alias("fold"))
                                                          for r in range(repeats)])).alias("_rf"))
    long = long.select("label", *feats, "_rf.rep", "_rf.fold").join(F.broadcast(coefs), ["rep", "fold"])
    pred = F.col("b0")
    for i, f in enumerate(feats):
        pred = pred + F.col("w")[i] * F.col(f)
    lin = long.withColumn("prediction", pred).groupBy("model", "rep", "fold").agg(*ML.metric_aggs()).collect()
    for row in lin:
        for metric in ("rmse", "mae", "r2"):
            results.setdefault((row["model"], metric), []).append(row[metric])
    full = L.moments(part, feats, "label")
    for name, alpha, ratio in LINEAR_MODELS:
        b0, w = _solve_linear(full, alpha, ratio)
        hm = hold.withColumn("prediction", L.linear_prediction(b0, w, feats)).agg(*ML.metric_aggs()).first()
        for metric in ("rmse", "mae", "r2"):
            holdout[(name, metric)] = hm[metric]
    # Tree families: one distributed fit per (repeat, fold) and a refit, run concurrently.
    makers = {"forest": lambda: ML.forest(50, 6), "boosting": lambda: ML.gbt(ML.BOOST_PRESETS["boosting_100"])}

    def fold_fit(name, r, f):
        model = makers[name]().fit(part.filter(F.col(f"fold{r}") != f))
        row = model.transform(part.filter(F.col(f"fold{r}") == f)).agg(*ML.metric_aggs()).first()
        return name, row

    def refit(name):
        model = makers[name]().fit(part)
        return name, model.transform(hold).agg(*ML.metric_aggs()).first()

    tasks = [lambda nm=nm, r=r, f=f: fold_fit(nm, r, f) for nm in makers for r in range(repeats) for f in range(folds)]
    for name, row in ML.run_parallel(tasks):
        for metric in ("rmse", "mae", "r2"):
            results.setdefault((name, metric), []).append(row[metric])
    for name, row in ML.run_parallel([lambda nm=nm: refit(nm) for nm in makers]):
        for metric in ("rmse", "mae", "r2"):
            holdout[(name, metric)] = row[metric]
    models = [m for m, _, _ in LINEAR_MODELS] + list(makers)
    hold_rmse = {m: holdout[(m, "rmse")] for m in models}
    out = []
    for m in models:
        rank = 1 + sum(1 for o in models if hold_rmse[o] < hold_rmse[m])
        for metric in ("rmse", "mae", "r2"):
            vals = [v for v in results[(m, metric)] if v is not None]
            out.append((m, metric, float(np.mean(vals)), float(np.std(vals)), holdout[(m, metric)], rank))
    return _rows(spark, out, "model string, metric string, cv_mean double, cv_std double, holdout double, rank int")


# The tuning grid: forest depth and leaf size (100 trees), boosting rounds and rate.
FOREST_GRID = [{"depth": d, "leaf": leaf} for d in (4, 8, 12) for leaf in (1, 5, 20)]
BOOST_GRID = [{"rounds": n, "rate": r} for n in (100, 300) for r in (0.05, 0.1)]


def grid_search(spark: SparkSession, table_dir: str, folds: int = 5, forest_trees: int = 100) -> DataFrame:
    """Mean and population std of fold RMSE for each grid candidate over 5 contiguous time folds;
    ``best`` marks the lowest mean per family (first in grid order on a tie) and overall.

    Boosting candidates that differ only in rounds share one fit: the first 100 rounds of a
    300-round model are the 100-round model, read from its per-round error."""
    df = prepared(spark, table_dir)
    train = df.filter(F.col("label").isNotNull())
    n = train.count()
    train = ordinal(train, ["observed_at", "reading_id"], out="_pos")
    train = cut_lineage(train.withColumn("fold", contiguous_fold(F.col("_pos"), n, folds)))

    def forest_fold(cand, f):
        m = ML.forest(forest_trees, cand["depth"], cand["leaf"]).fit(train.filter(F.col("fold") != f))
        return ML.rmse(m.transform(train.filter(F.col("fold") == f)))

    def boost_fold(rate, f):
        max_rounds = max(c["rounds"] for c in BOOST_GRID)
        m = ML.gbt(ML.BoostPreset(max_rounds, rate, 5)).fit(train.filter(F.col("fold") != f))
        curve = m.evaluateEachIteration(train.filter(F.col("fold") == f), "squared")
        return {c["rounds"]: math.sqrt(curve[c["rounds"] - 1]) for c in BOOST_GRID if c["rate"] == rate}

    ftasks = [lambda c=c, f=f: forest_fold(c, f) for c in FOREST_GRID for f in range(folds)]
    rates = sorted({c["rate"] for c in BOOST_GRID})
    btasks = [lambda r=r, f=f: boost_fold(r, f) for r in rates for f in range(folds)]
    fres = ML.run_parallel(ftasks)
    bres = ML.run_parallel(btasks)
    rows = []
    for i, c in enumerate(FOREST_GRID):
        vals = fres[i * folds:(i + 1) * folds]
        rows.append(("forest", f"depth={c['depth']};leaf={c['leaf']}", float(np.mean(vals)), float(np.std(vals))))
    for c in BOOST_GRID:
        k = rates.index(c["rate"])
        vals = [bres[k * folds + f][c["rounds"]] for f in range(folds)]
        rows.append(("boosting", f"rounds={c['rounds']};rate={c['rate']}", float(np.mean(vals)), float(np.std(vals))))
    best = set()
    for fam in ("forest", "boosting"):
        idx = [i for i, r in enumerate(rows) if r[0] == fam]
        best.add(min(idx, key=lambda i: (rows[i][2], i)))
    best.add(min(range(len(rows)), key=lambda i: (rows[i][2], i)))
    return _rows(spark, [(*r, i in best) for i, r in enumerate(rows)],
                 "family string, params string, cv_rmse_mean double, cv_rmse_std double, best boolean")


#: 35 models that differ only in their seeds; each tree sees nine tenths of the rows, each split most inputs.
BAG = R.Settings(trees=35, depth=5, sample=0.9, inputs=0.7, seed=35)


def _bag(spark: SparkSession, table_dir: str, train_roles: list[str], rounds: int, rate: float,
         settings: R.Settings) -> tuple[R.Boosted, R.Binning, DataFrame]:
    df = cut_lineage(with_time_roles(model_frame(spark, table_dir)))
    train = df.filter(F.col("role").isin(train_roles))
    binning = R.fit_bins(train, MODEL_FEATURES, 32)
    frame = store(R.binned(train, binning, "reading_id", "label"))
    return R.boost_on_spark(frame, binning.count, rounds, rate, settings), binning, df


def seed_bagging(spark: SparkSession, table_dir: str, rounds: int = 40, rate: float = 0.15,
                 settings: R.Settings = BAG) -> DataFrame:
    """Mean prediction of 35 boosted models that differ only in their random samples, for every
    unlabelled reading. All models are trained in the same passes over the labelled ones."""
    model, binning, df = _bag(spark, table_dir, ["train", "test"], rounds, rate, settings)
    score = df.filter(F.col("role") == "score")
    made = R.predict_on_spark(R.binned(score, binning, "reading_id", "label"), model)
    return score.join(made.select(F.col("id").alias("reading_id"), "y_pred"), "reading_id").select(
        "reading_id", "ride", "observed_at", "y_pred")


def seed_bagging_holdout(spark: SparkSession, table_dir: str, rounds: int = 40, rate: float = 0.15,
                         settings: R.Settings = BAG) -> dict:
    """RMSE on the time holdout of the mean of all models and of each model, fitted on the rest."""
    model, binning, df = _bag(spark, table_dir, ["train"], rounds, rate, settings)
    made = R.predict_on_spark(R.binned(df.filter("role = 'test'"), binning, "reading_id", "label"), model, each=True)
    every = F.concat("y_pred", F.array(F.aggregate("y_pred", F.lit(0.0), lambda a, v: a + v) / F.size("y_pred")))
    errors = made.select("y", F.posexplode(every).alias("model", "p")).groupBy("model").agg(
        F.sqrt(F.avg((F.col("p") - F.col("y")) ** 2)).alias("rmse")).orderBy("model").collect()
    return {"bag": errors[-1].rmse, "singles": [r.rmse for r in errors[:-1]]}


# The learning-rate schedule: nine (rounds, rate) pairs.
SCHEDULE = list(zip(range(100, 3000, 300), [round(0.15 - 0.01 * i, 2) for i in range(9)]))
# Four feature subsets of the schedule ensemble.
SCHEDULE_SUBSETS = {
    "all": MODEL_FEATURES,
    "no_weather": [f for f in MODEL_FEATURES if f != "weather_comfort"],
    "no_calendar": [f for f in MODEL_FEATURES if f not in ("hour_centered", "weekday", "year_offset", "holiday_score")],
    "no_events": [f for f in MODEL_FEATURES if f not in ("time_to_next_event", "has_downtime")],
}


def schedule_ensemble(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean of 36 boosted fits: the nine (rounds, rate) pairs of the schedule on four feature
    subsets, predicting every scoring reading."""
    base = with_time_roles(model_frame(spark, table_dir))
    df = base
    for name, feats in SCHEDULE_SUBSETS.items():
        df = ML.assemble(df, feats, out=f"f_{name}")
    df = cut_lineage(df)
    train = df.filter(F.col("role") != "score")
    tasks = []
    for name in SCHEDULE_SUBSETS:
        for rounds, rate in SCHEDULE:
            preset = ML.BoostPreset(rounds, rate, 5)
            tasks.append(lambda n=name, p=preset: ML.gbt(p).setFeaturesCol(f"f_{n}").fit(train))
    models = ML.run_parallel(tasks)
    out = _mean_prediction(models, df.filter(F.col("role") == "score"))
    return out.select("reading_id", "ride", "observed_at", "y_pred")


def per_segment_forecast(spark: SparkSession, table_dir: str, preset: str = "boosting_100", seed: int = 42) -> DataFrame:
    """One boosted model per countdown segment, each using the countdowns its segment has
    (standardised with training mean and sample std), a seeded 80/20 holdout of its training rows
    ('Validation') and its scoring rows ('Final'), stacked."""
    mf = model_frame(spark, table_dir)
    cds = clean(spark, table_dir).select("reading_id", *COUNTDOWNS)
    df = mf.join(cds, "reading_id", "left").withColumn("segment", null_pattern_segment(*[F.col(c) for c in COUNTDOWNS]))
    u = uniform_hash(F.col("reading_id"), seed, "segment_split")
    df = df.withColumn("split_key", F.when(F.col("label").isNull(), "Final")
                       .when(u < 0.2, "Validation").otherwise("Train"))
    df = store_by_key(df, "segment")
    outs = []

    def run(segment):
        feats = MODEL_FEATURES + list(SEGMENT_COUNTDOWNS[segment])
        seg = df.filter(F.col("segment") == segment)
        mom = T.fit_moments(seg.filter(F.col("split_key") == "Train"), feats, sample=True)
        seg = T.standard_scale(seg.fillna({c: 0.0 for c in COUNTDOWNS}), mom)
        seg = ML.assemble(seg, feats)
        train = seg.filter(F.col("split_key") == "Train")
        if train.limit(1).count() == 0:
            return None
        model = ML.gbt(ML.BOOST_PRESETS[preset]).fit(train)
        return model.transform(seg.filter(F.col("split_key").isin("Validation", "Final"))).select(
            "reading_id", "ride", "observed_at", "segment", "split_key", F.col("prediction").alias("y_pred"))

    for res in ML.run_parallel([lambda s=s: run(s) for s in SEGMENT_COUNTDOWNS]):
        if res is not None:
            outs.append(res)
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def write_per_segment_forecast(spark: SparkSession, table_dir: str, out_path: str) -> str:
    """One output folder per segment."""
    return write_partitioned(per_segment_forecast(spark, table_dir), out_path, "segment")


def global_forecast_frames(spark: SparkSession, table_dir: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """Clean readings with time roles and the three growing feature sets' columns."""
    readings = with_ride_attributes(clean(spark, table_dir), spark, table_dir, ("ride_kind",))
    readings = readings.withColumnRenamed(LABEL, "label")
    numeric = ["adjust_capacity", "downtime", "current_wait_time"] + COUNTDOWNS
    nulls = readings.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in numeric]).first()
    set1 = [c for c in numeric if nulls[c] == 0]
    # The vocabulary and weather means below each read the rows with their roles: materialise once.
    df = cut_lineage(with_time_roles(readings))
    vocab = T.fit_vocabulary(df.filter(F.col("role") == "train"), "ride_kind")
    kinds = T.one_hot(F.col("ride_kind"), vocab, "kind_")
    cal = {k: v for k, v in calendar_columns(F.col("observed_at")).items()
           if k in ("year", "month", "day", "hour", "minute", "weekday", "weekend")}
    filled = {f"{c}_filled": F.coalesce(F.col(c), F.lit(1440.0)) for c in COUNTDOWNS}
    df = df.withColumns({**kinds, **cal, **filled})
    set2 = set1 + list(kinds) + list(cal) + list(filled)
    weather = read_weather(spark, table_dir)
    measures = ["temp", "dew_point", "feels_like", "pressure", "humidity", "wind_speed", "rain_1h", "snow_1h",
                "clouds_all"]
    per_time = weather.groupBy("observed_at").agg(*[F.avg(m).alias(m) for m in measures])
    df = enrich_exact(df, per_time, how="left")
    means = T.fit_means(df.filter(F.col("role") == "train"), measures)
    df = df.fillna({m: (v if v is not None else 0.0) for m, v in means.items()})
    set3 = set2 + measures
    return cut_lineage(df), {"1": set1, "2": set2, "3": set3}


def global_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """One least-squares model for all rides on three growing feature sets (complete numeric
    columns; plus ride-kind one-hot, calendar parts and countdowns filled with 1440; plus exact-time
    weather), fitted before the last fifth in time and scored on it: mae, rmse, r2 per set."""
    df, sets = global_forecast_frames(spark, table_dir)
    # The sets are nested and every column is complete, so one moment pass over the largest set
    # holds the moments of all three; their test metrics come from one more pass.
    widest = max(sets.values(), key=len)
    full = L.moments(df.filter(F.col("role") == "train"), widest, "label")
    preds, aggs = {}, []
    for k, feats in sets.items():
        b0, w = L.solve_ridge(L.sub_moments(full, list(feats) + ["label"]), 0.0)
        preds[f"_p{k}"] = L.linear_prediction(b0, w, feats)
        aggs += [a.alias(f"{name}_{k}") for a, name in zip(ML.metric_aggs("label", f"_p{k}"), ("n", "mae", "rmse", "r2"))]
    r = df.filter(F.col("role") == "test").withColumns(preds).agg(*aggs).first()
    rows = [(int(k), metric, r[f"{metric}_{k}"]) for k in sets for metric in ("mae", "rmse", "r2")]
    return _rows(spark, rows, "feature_set int, metric string, value double")


def write_global_forecast(spark: SparkSession, table_dir: str, out_path: str, feature_set: str = "3") -> str:
    """Refit the chosen set on every labelled row and export scoring-row predictions, KEY 'Final'."""
    df, sets = global_forecast_frames(spark, table_dir)
    feats = sets[feature_set]
    b0, w = L.solve_ridge(L.moments(df.filter(F.col("label").isNotNull()), feats, "label"), 0.0)
    scored = df.filter(F.col("role") == "score").withColumn("y_pred", L.linear_prediction(b0, w, feats))
    return export_predictions(scored, out_path, "Final")


def learning_curve(spark: SparkSession, table_dir: str, folds: int = 5,
                   sizes=(0.1, 0.325, 0.55, 0.775, 1.0)) -> DataFrame:
    """Mean train and CV RMSE of least squares at growing shares of each training split (5
    contiguous time folds). Every (fold, size) training subset is a prefix of the training part,
    so all subsets' moments come from one exploded aggregation."""
    df = with_time_roles(model_frame(spark, table_dir))
    feats = list(MODEL_FEATURES)
    train = df.filter(F.col("label").isNotNull())
    n = train.count()
    train = ordinal(train, ["observed_at", "reading_id"], out="_pos")
    train = cut_lineage(train.withColumn("fold", contiguous_fold(F.col("_pos"), n, folds)))
    bounds = {r["fold"]: (r["lo"], r["hi"]) for r in
              train.groupBy("fold").agg(F.min("_pos").alias("lo"), F.max("_pos").alias("hi")).collect()}
    combos = []
    for f in range(folds):
        lo, hi = bounds[f]
        n_train = n - (hi - lo + 1)
        for s in sizes:
            combos.append((f, s, lo, hi - lo + 1, max(1, int(math.floor(s * n_train)))))
    arr = F.array(*[F.struct(F.lit(f).alias("cf"), F.lit(s).alias("cs"), F.lit(lo).alias("lo"),
                             F.lit(ln).alias("ln"), F.lit(k).alias("k")) for f, s, lo, ln, k in combos])
    ex = train.select("_pos", "fold", "label", *feats, F.explode(arr).alias("_c")).select("*", "_c.*")
    in_train = (F.col("fold") != F.col("cf"))
    tpos = F.when(F.col("_pos") < F.col("lo"), F.col("_pos")).otherwise(F.col("_pos") - F.col("ln"))
    ex = ex.filter(in_train & (tpos < F.col("k")))
    cols = feats + ["label"]
    sums = {}
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}"))
    for r in ex.groupBy("cf", "cs").agg(*aggs).collect():
        p = len(cols)
        pp = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                pp[i, j] = pp[j, i] = r[f"p{i}_{j}"]
        sums[(r["cf"], r["cs"])] = {"n": r["n"], "s": np.array([r[f"s{i}"] for i in range(p)]), "pp": pp}
    test_sums = ML.fold_sums(train, feats, "label", "fold")
    rows = []
    for s in sizes:
        tr, cv = [], []
        for f in range(folds):
            part = sums[(f, s)]
            m = ML.sums_to_moments(cols, [part])
            b0, w = L.solve_ridge(m, 0.0)
            tr.append(math.sqrt(ML.sse_from_sums(part, b0, w) / part["n"]))
            cv.append(math.sqrt(ML.sse_from_sums(test_sums[f], b0, w) / test_sums[f]["n"]))
        rows.append((s, float(np.mean(tr)), float(np.mean(cv))))
    return _rows(spark, rows, "train_share double, train_rmse double, cv_rmse double")


def _linear_fit(df: DataFrame, feats):
    m = L.moments(df.filter(F.col("role") == "train"), feats, "label")
    return L.solve_ridge(m, 0.0), m


def shapley_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean absolute Shapley attribution per feature of the least-squares model, on the time
    holdout. For a linear model with an interventional baseline the attribution of feature j is
    exactly w_j (x_j - mean x_j), so no coalition sampling is needed."""
    df, feats = _linear_frame(spark, table_dir)
    (b0, w), m = _linear_fit(df, feats)
    hold = df.filter(F.col("role") == "test")
    aggs = [F.avg(F.abs(F.lit(float(w[i])) * (F.col(f) - F.lit(float(m.mean[i]))))).alias(f) for i, f in enumerate(feats)]
    row = hold.agg(*aggs)
    parts = ", ".join(f"'{f}', `{f}`" for f in feats)
    return row.selectExpr(f"stack({len(feats)}, {parts}) AS (feature, mean_abs_shap)")


def partial_dependence(spark: SparkSession, table_dir: str, points: int = 50, top: int = 3) -> DataFrame:
    """Per-row (ICE) and mean predictions of the least-squares model over ``points`` grid values
    between the 5th and 95th percentiles of each of the ``top`` features with the largest
    standardised coefficients, on the time holdout rows."""
    df, feats = _linear_frame(spark, table_dir)
    (b0, w), m = _linear_fit(df, feats)
    sd = np.sqrt(np.maximum(np.diag(m.cov)[:-1], 0))
    chosen = [feats[i] for i in np.argsort(-np.abs(w * sd), kind="stable")[:top]]
    q = T.exact_quantiles(df.filter(F.col("role") == "train"), chosen, [0.05, 0.95])
    hold = df.filter(F.col("role") == "test").withColumn("_base", L.linear_prediction(b0, w, feats))
    grid = []
    for f in chosen:
        lo, hi = q[f]
        for k in range(points):
            grid.append(F.struct(F.lit(f).alias("feature"), F.lit(k).alias("point"),
                                 F.lit(lo + (hi - lo) * k / (points - 1)).alias("value"),
                                 F.lit(float(w[feats.index(f)])).alias("coef")))
    own = F.element_at(F.map_from_arrays(F.array(*[F.lit(f) for f in chosen]),
                                         F.array(*[F.col(f) for f in chosen])), F.col("feature"))
    ice = hold.select("reading_id", "_base", *chosen, F.explode(F.array(*grid)).alias("_g")).select(
        "reading_id", "_base", *chosen, "_g.*")
    ice = ice.select("feature", "point", "value", "reading_id",
                     (F.col("_base") + F.col("coef") * (F.col("value") - own)).alias("y_pred"))
    mean = ice.groupBy("feature", "point", "value").agg(F.avg("y_pred").alias("y_pred")).withColumn(
        "reading_id", F.lit(None).cast("bigint"))
    return ice.withColumn("kind", F.lit("ice")).unionByName(mean.withColumn("kind", F.lit("mean")))


KNN_SCALED = ["adjust_capacity", "downtime", "current_wait_time", "time_to_parade_1", "time_to_parade_2",
              "time_to_night_show", "hour", "weekday", "month"]
KNN_GRID = ["current_wait_time", "hour", "adjust_capacity", "weekday", "month"]


def knn_frame(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean readings that have an exact-time weather row, with the kNN inputs (countdown nulls 0)."""
    from panelcast.functions.calendar import weekday
    readings = clean(spark, table_dir)
    times = read_weather(spark, table_dir).select("observed_at").distinct()
    df = readings.join(times, "observed_at", "left_semi")
    return df.select("reading_id", "observed_at", "ride", F.col(LABEL).alias("label"),
                     F.col("adjust_capacity").cast("double").alias("adjust_capacity"),
                     F.col("downtime").cast("double").alias("downtime"),
                     F.coalesce(F.col("current_wait_time").cast("double"), F.lit(0.0)).alias("current_wait_time"),
                     *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in COUNTDOWNS],
                     F.hour("observed_at").cast("double").alias("hour"),
                     weekday(F.col("observed_at")).cast("double").alias("weekday"),
                     F.month("observed_at").cast("double").alias("month"))


def knn_forecast(spark: SparkSession, table_dir: str, k: int = 25) -> DataFrame:
    """Each scoring reading's wait in two hours as the 1/distance-weighted mean label of its k
    nearest training readings: inputs standardised with training mean and population std, plus an
    unscaled one-hot ride (rides differ by sqrt(2)); exact neighbours, ties to the smaller id."""
    from panelcast.operators.knn import inverse_distance_mean, knn_neighbours
    df = knn_frame(spark, table_dir)
    train = df.filter(F.col("label").isNotNull())
    mom = T.fit_moments(train, KNN_SCALED, sample=False)
    scaled = cut_lineage(T.standard_scale(df, mom))
    neigh = knn_neighbours(scaled.filter(F.col("label").isNotNull()), scaled.filter(F.col("label").isNull()),
                           "reading_id", KNN_SCALED, k, KNN_GRID, category="ride")
    pred = inverse_distance_mean(neigh)
    return scaled.filter(F.col("label").isNull()).join(pred, scaled["reading_id"] == pred["q_key"]).select(
        "reading_id", "observed_at", "ride", "y_pred")


def write_knn_forecast(spark: SparkSession, table_dir: str, out_path: str) -> str:
    """Export the kNN forecast with KEY 'Final'."""
    return export_predictions(knn_forecast(spark, table_dir).withColumnRenamed("ride", "attraction"), out_path, "Final")


ENTITY_FEATURES = [f for f in MODEL_FEATURES if f != "is_hot_ride"]
ENTITY_LINEAR = {"linear": 0.0, "ridge": 1.0}


def _entity_frame(spark: SparkSession, table_dir: str, min_rows: int, folds: int) -> tuple[DataFrame, DataFrame]:
    """Model frame of rides with at least ``min_rows`` training rows, and its expanding time folds
    per ride: (ride, fold, role, reading_id) for every training row in a fold."""
    from panelcast.operators.splits import expanding_fold_rows
    mf = model_frame(spark, table_dir)
    sizes = mf.filter(F.col("label").isNotNull()).groupBy("ride").agg(F.count(F.lit(1)).alias("_n"))
    kept = sizes.filter(F.col("_n") >= min_rows)
    mf = mf.join(kept.select("ride"), "ride", "left_semi")
    mom = T.fit_moments(mf.filter(F.col("label").isNotNull()), ENTITY_FEATURES, sample=False)
    mf = cut_lineage(T.standard_scale(mf, mom))
    train = mf.filter(F.col("label").isNotNull())
    pos = ordinal(train.select("reading_id", "ride", "observed_at"), ["observed_at", "reading_id"], ["ride"],
                  out="_pos").join(kept, "ride")
    rows = expanding_fold_rows(pos, F.col("_pos"), F.col("_n"), folds).select("ride", "fold", "role", "reading_id")
    return mf, cut_lineage(rows)


def entity_forecast_scores(spark: SparkSession, table_dir: str, min_rows: int = 20, folds: int = 3,
                           forest: R.Settings = RIDE_FOREST, k: int = 7) -> tuple[DataFrame, DataFrame]:
    """Per ride: CV RMSE of linear, ridge, forest and kNN models on expanding time folds, their
    inverse-error weights, and the blended forecast of the ride's scoring rows.

    Linear members come from per-(ride, fold) moments (one grouped pass); kNN searches neighbours
    inside the ride (exact, see the kNN operator); the forests of all rides and folds, and those on all
    of a ride's training rows, are grown together. Returns (weights table, predictions)."""
    from panelcast.operators.knn import inverse_distance_mean, knn_neighbours
    mf, folds_df = _entity_frame(spark, table_dir, min_rows, folds)
    feats = ENTITY_FEATURES
    fr = folds_df.join(mf.select("reading_id", "label", *feats), "reading_id")
    # Folds scored by every member: those with both training and test rows.
    scored = (fr.groupBy("ride", "fold").agg(F.count_if(F.col("role") == "train").alias("_tr"),
                                             F.count_if(F.col("role") == "test").alias("_te"))
              .filter((F.col("_tr") > 0) & (F.col("_te") > 0)).select("ride", "fold"))
    fr = fr.join(scored, ["ride", "fold"], "left_semi").withColumn(
        "_rf", F.concat_ws("|", "ride", F.col("fold").cast("string")))
    test = fr.filter(F.col("role") == "test")
    errors = []
    # Linear members: per (ride, fold) coefficients from a grouped solve of the training part.
    for name, alpha in ENTITY_LINEAR.items():
        coefs = L.grouped_coefficients(fr.filter(F.col("role") == "train"), "_rf", feats, "label", alpha=alpha)
        errors.append(L.predict_grouped(test, coefs, "_rf", feats).groupBy("ride", "fold").agg(
            F.sqrt(F.avg((F.col("label") - F.col("y_pred")) ** 2)).alias("e")).withColumn("model", F.lit(name)))
    # kNN member: neighbours within the same (ride, fold) training part.
    cv_train = fr.filter(F.col("role") == "train").withColumn("_k", F.concat_ws("|", "_rf", F.col("reading_id").cast("string")))
    cv_test = test.withColumn("_k", F.concat_ws("|", "_rf", F.col("reading_id").cast("string")))
    neigh = knn_neighbours(cv_train, cv_test, "_k", feats, k, feats[:3], category="_rf", category_gap=1e12)
    knn_pred = inverse_distance_mean(neigh).join(cv_test.select(F.col("_k").alias("q_key"), "ride", "fold", "label"),
                                                 "q_key")
    errors.append(knn_pred.groupBy("ride", "fold").agg(
        F.sqrt(F.avg((F.col("label") - F.col("y_pred")) ** 2)).alias("e")).withColumn("model", F.lit("knn")))
    # Forest member: fold -1 stands for all training rows, whose forest scores the unlabelled ones.
    every = mf.select("ride", F.lit(-1).alias("fold"), F.when(F.col("label").isNull(), "test").otherwise("train").alias("role"),
                      "reading_id", "label", *feats).unionByName(fr.select("ride", "fold", "role", "reading_id", "label", *feats))
    groups = numbered(every.select("ride", "fold").distinct(), ["ride", "fold"])
    binning = R.fit_bins(mf, feats, 32)
    every = every.join(groups, ["ride", "fold"])
    grown, asked = (R.binned(every.filter(F.col("role") == r), binning, "reading_id", "label", F.col("group"))
                    for r in ("train", "test"))
    asked = store(asked)
    forest_pred = store(R.predict_per_group(R.grow_per_group(store(grown), binning.count, forest), asked)
                        .join(groups, "group").withColumnRenamed("id", "reading_id"))
    errors.append(forest_pred.filter("fold >= 0").join(test.select("ride", "fold", "reading_id", "label"),
                                                       ["ride", "fold", "reading_id"])
                  .groupBy("ride", "fold").agg(F.sqrt(F.avg((F.col("label") - F.col("y_pred")) ** 2)).alias("e"))
                  .withColumn("model", F.lit("forest")))
    # Weights per ride from mean CV RMSE: 1 / (rmse + 0.1), normalised within the ride.
    cv = errors[0].select("ride", "model", "e")
    for e in errors[1:]:
        cv = cv.unionByName(e.select("ride", "model", "e"))
    cv = cv.filter(F.col("e").isNotNull()).groupBy("ride", "model").agg(F.avg("e").alias("cv_rmse"))
    raw = 1.0 / (F.col("cv_rmse") + F.lit(0.1))
    weights = cv.withColumn("weight", raw / F.sum(raw).over(Window.partitionBy("ride"))).select(
        "ride", "model", "cv_rmse", "weight")
    weights = cut_lineage(weights)
    # Refit on every training row of the ride and blend the scoring rows.
    train = mf.filter(F.col("label").isNotNull())
    score = mf.filter(F.col("label").isNull())
    parts = []
    for name, alpha in ENTITY_LINEAR.items():
        coefs = L.grouped_coefficients(train, "ride", feats, "label", alpha=alpha)
        parts.append(L.predict_grouped(score, coefs, "ride", feats).select("reading_id", F.lit(name).alias("model"),
                                                                             "y_pred"))
    nk = knn_neighbours(train, score, "reading_id", feats, k, feats[:3], category="ride", category_gap=1e12)
    parts.append(inverse_distance_mean(nk).select(F.col("q_key").alias("reading_id"), F.lit("knn").alias("model"),
                                                  "y_pred"))
    parts.append(forest_pred.filter("fold = -1").select("reading_id", F.lit("forest").alias("model"), "y_pred"))
    preds = parts[0]
    for p_ in parts[1:]:
        preds = preds.unionByName(p_)
    blended = (preds.join(score.select("reading_id", "ride", "observed_at"), "reading_id")
               .join(weights.select("ride", "model", "weight"), ["ride", "model"])
               .groupBy("reading_id", "ride", "observed_at").agg(F.sum(F.col("weight") * F.col("y_pred")).alias("y_pred")))
    return weights, blended


def entity_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-ride blended forecast of every scoring reading of rides with at least 20 training rows."""
    return entity_forecast_scores(spark, table_dir)[1]


def write_entity_forecast(spark: SparkSession, table_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the per-ride weights and CV RMSE as a side table, and the predictions."""
    from panelcast.sources.sinks import write_parquet
    weights, preds = entity_forecast_scores(spark, table_dir)
    return write_parquet(weights, f"{out_dir}/weights"), write_parquet(preds, f"{out_dir}/predictions")
