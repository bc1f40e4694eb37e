"""House, fitness, subscriber, trial and recommendation jobs.

Closed-form reports are compared with SQL; fitted models are checked against
brute-force numpy solutions or against the acceptance rules of their purpose.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courselens.ml.metrics import binary_label_rates, regression_metrics
from courselens.plans import fitness as G
from courselens.plans import houses as H
from courselens.plans import recommendations as R
from courselens.plans import subscribers as S
from courselens.plans import trials as T
from courselens.session import job_dir

from conftest import check_against_sql, data_dir, odd_dir

CASES = [
    (H.run_house_feature_correlations, H.HOUSE_FEATURE_CORRELATIONS_SQL),
    (H.run_house_price_correlations, H.HOUSE_PRICE_CORRELATIONS_SQL),
    (H.run_house_category_encoding, H.HOUSE_CATEGORY_ENCODING_SQL),
    (H.run_house_price_totals, H.HOUSE_PRICE_TOTALS_SQL),
    (H.run_price_per_sqft_by_zipcode, H.PRICE_PER_SQFT_BY_ZIPCODE_SQL),
    (H.run_price_square_roots, H.PRICE_SQUARE_ROOTS_SQL),
    (G.run_gender_index, G.GENDER_INDEX_SQL),
    (G.run_competitor_stats_by_gender, G.COMPETITOR_STATS_BY_GENDER_SQL),
    (S.run_subscriber_model_inputs, S.SUBSCRIBER_MODEL_INPUTS_SQL),
    (S.run_churn_rate_by_country, S.CHURN_RATE_BY_COUNTRY_SQL),
    (T.run_trial_country_groups, T.TRIAL_COUNTRY_GROUPS_SQL),
    (T.run_trial_conversion_rates, T.TRIAL_CONVERSION_RATES_SQL),
    (R.run_user_viewing_history, R.USER_VIEWING_HISTORY_SQL),
    (R.run_user_course_rating_matrix, R.USER_COURSE_RATING_MATRIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    check_against_sql(job(spark, path), path, sql)


def test_correlation_edge_cases(spark):
    df = spark.createDataFrame(
        [(1.0, 2, 1.0, 10, 1.0, 5, 0), (2.0, 4, 1.0, 20, None, 5, 0), (3.0, 7, 1.0, 30, 2.0, 5, 0)],
        "price double, bedrooms int, bathrooms double, sqft_living int, floors double, sqft_above int, sqft_basement int",
    )
    got = {(r.col_a, r.col_b): r.corr for r in H.feature_correlations(df).collect()}
    assert len(got) == 49
    assert got[("bathrooms", "price")] is None  # constant column
    assert got[("bathrooms", "bathrooms")] is None
    assert got[("price", "price")] == 1.0
    assert got[("price", "sqft_living")] == pytest.approx(1.0)
    # NULL floors counts as 0: floors = 1, 0, 2.
    assert got[("price", "floors")] == pytest.approx(np.corrcoef([1, 2, 3], [1, 0, 2])[0, 1])


def test_holdout_split_is_stable(spark):
    path = data_dir("sf0.01")
    houses = spark.read.parquet(f"{path}/house_sales.parquet")
    a = H.holdout_split(houses)
    b = H.holdout_split(houses.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.drop("split").exceptAll(houses).count() == 0 and a.count() == houses.count()
    share = a.where("split = 'holdout'").count() / a.count()
    assert 0.17 < share < 0.23
    large = H.run_house_holdout_split(spark, data_dir("sf0.1"))
    n = large.count()
    assert n >= 10_000
    assert 0.19 <= large.where("split = 'holdout'").count() / n <= 0.21


def test_price_model_acceptance(spark):
    path = data_dir("sf0.01")
    metrics = {r.metric: r.value for r in H.run_house_price_model(spark, path).collect()}
    assert set(metrics) == {"train_r2", "train_rmse", "holdout_r2", "holdout_rmse", "reg_param", "elastic_net_param"}
    assert metrics["holdout_r2"] >= 0.5
    assert metrics["reg_param"] in H.REG_PARAMS and metrics["elastic_net_param"] in H.ELASTIC_NET_PARAMS


def test_fitness_regression_matches_least_squares(spark):
    path = data_dir("sf0.01")
    gym = spark.read.parquet(f"{path}/gym_competitors.parquet")
    got = {r.term: r.coefficient for r in G.fitness_regression(gym, job_dir(spark, "t")).collect()}
    rows = gym.where("Gender IS NOT NULL AND Weight IS NOT NULL").toPandas()
    top = rows.Gender.value_counts().sort_index().sort_values(ascending=False, kind="stable").index[0]
    x = np.column_stack([np.ones(len(rows)), rows.Age, rows.Height, rows.Weight, (rows.Gender == top).astype(float)])
    beta, *_ = np.linalg.lstsq(x, rows.NoOfReps.astype(float), rcond=None)
    want = dict(zip(["intercept", "Age", "Height", "Weight", f"Gender_{top}"], beta))
    assert got.keys() == want.keys()
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-9)


def test_segments_profile_and_silhouette(spark):
    path = data_dir("sf0.01")
    gym = spark.read.parquet(f"{path}/gym_competitors.parquet")
    assigned, model = G.segment(gym)
    pdf = assigned.select("cluster", "features").toPandas()
    x = np.stack(pdf.features.map(lambda v: v.toArray()))
    labels = pdf.cluster.to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    profile = {r.cluster: r for r in G.cluster_profile(assigned).collect()}
    for c in range(5):
        members = x[labels == c]
        assert profile[c].competitors == len(members)
        assert profile[c].age == pytest.approx(members[:, 0].mean(), rel=1e-9)
        assert profile[c].gender_share == pytest.approx(members[:, 3].mean(), rel=1e-9, abs=1e-12)
    # Brute-force silhouette with squared Euclidean distance.
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    got = G.silhouette(assigned).first().silhouette
    assert got == pytest.approx(np.mean(s), rel=1e-6)
    # Within-cluster sum of squares against a plain Lloyd's k-means with restarts.
    wcss = sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in range(5))
    assert wcss <= 1.1 * _best_lloyd_wcss(x, 5)


def _best_lloyd_wcss(x, k, restarts=10, rounds=50):
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(restarts):
        centres = x[rng.choice(len(x), 1)]
        while len(centres) < k:  # k-means++ seeding
            d = ((x[:, None, :] - centres[None]) ** 2).sum(-1).min(1)
            centres = np.vstack([centres, x[rng.choice(len(x), 1, p=d / d.sum())]])
        for _ in range(rounds):
            assign = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
            centres = np.array([x[assign == c].mean(0) if (assign == c).any() else centres[c] for c in range(k)])
        best = min(best, ((x - centres[assign]) ** 2).sum())
    return best


def test_forecast_and_metrics(spark):
    path = data_dir("sf0.01")
    subs = spark.read.parquet(f"{path}/subscribers.parquet")
    out = job_dir(spark, "forecast")
    train, holdout = S.forecast(subs, out)
    hp = holdout.toPandas()
    y, p = hp.next_month_views.astype(float), hp.prediction
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    metrics = {(r.subset, r.metric): r.value for r in spark.read.parquet(f"{out}/metrics").collect()}
    assert metrics[("holdout", "r2")] == pytest.approx(r2, rel=1e-9)
    assert metrics[("holdout", "rmse")] == pytest.approx(np.sqrt(((y - p) ** 2).mean()), rel=1e-9)
    assert r2 >= 0.3


def test_churn_model_beats_majority(spark):
    path = data_dir("sf0.01")
    subs = spark.read.parquet(f"{path}/subscribers.parquet")
    holdout = S.churn(subs, job_dir(spark, "churn"))
    rates = {r.label: r for r in binary_label_rates(holdout).collect()}
    assert rates[1].tpr + rates[0].fpr == pytest.approx(1.0)
    assert rates[0].tpr + rates[1].fpr == pytest.approx(1.0)
    scored = holdout.toPandas()
    assert rates[1].tpr == pytest.approx(((scored.label == 1) & (scored.prediction == 1)).sum() / (scored.label == 1).sum())
    acc = (scored.label == scored.prediction).mean()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert acc > majority
    assert set(scored.prediction) <= {0, 1}


def test_label_rates_brute_force(spark):
    rows = [(1, 1)] * 5 + [(1, 0)] * 3 + [(0, 0)] * 7 + [(0, 1)] * 2
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = {r.label: r for r in binary_label_rates(df).collect()}
    assert got[1].tpr == pytest.approx(5 / 8) and got[1].fpr == pytest.approx(2 / 9)
    assert got[0].tpr == pytest.approx(7 / 9) and got[0].fpr == pytest.approx(3 / 8)
    assert got[0].recall == got[1].recall == pytest.approx(5 / 8)
    empty = {r.label: r for r in binary_label_rates(df.where("label = 1")).collect()}
    assert empty[0].tpr is None


def test_regression_metrics_brute_force(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (4.0, 5.0)], "y double, prediction double")
    got = regression_metrics(df, "y").first()
    y, p = np.array([1.0, 2, 4]), np.array([1.5, 1, 5])
    assert got.r2 == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert got.rmse == pytest.approx(np.sqrt(((y - p) ** 2).mean()))


def test_trial_models(spark):
    path = data_dir("sf0.01")
    trials = spark.read.parquet(f"{path}/free_trials.parquet")
    tree = T.conversion_tree(trials, job_dir(spark, "tree")).toPandas()
    forest = T.conversion_forest(trials, job_dir(spark, "forest")).toPandas()
    assert sorted(tree.trial_id) == sorted(forest.trial_id)
    majority = max(tree.label.mean(), 1 - tree.label.mean())
    tree_acc = (tree.label == tree.prediction).mean()
    forest_acc = (forest.label == forest.prediction).mean()
    assert tree_acc >= majority and forest_acc >= majority
    assert forest_acc >= tree_acc - 0.02
    accuracies = {r.model: r.accuracy for r in T.run_trial_model_accuracy(spark, path).collect()}
    assert accuracies["tree"] == pytest.approx(tree_acc) and accuracies["forest"] == pytest.approx(forest_acc)
    rules = T.tree_rules(trials).collect()
    model = T.fit_tree(T._split(trials, 42)[0])
    assert len(rules) == model.stages[-1].numNodes and max(r.depth for r in rules) <= 3
    leaves = [r for r in rules if r.kind == "leaf"]
    assert len(leaves) * 2 == len(rules) + 1 and {r.prediction for r in leaves} <= {0, 1}
    text = " ".join(r.rule or "" for r in rules)
    assert "country_group" not in text or any(name in text for name in model.stages[0].labels)


def test_forest_votes(spark):
    trials = spark.read.parquet(f"{data_dir('sf0.01')}/free_trials.parquet")
    train, holdout = T._split(trials, 42)
    model = T.fit_forest(train)
    rows = model.transform(holdout).select("trial_id", "features", "prediction").collect()
    voted = {r.trial_id: r.prediction for r in T._scored(model, holdout).collect()}
    for r in rows[:300]:
        ones = sum(tree.predict(r.features) for tree in model.stages[-1].trees)
        assert voted[r.trial_id] == (r.prediction if ones == 5 else ones > 5)


def test_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    trials = spark.read.parquet(f"{path}/free_trials.parquet")
    got = T.watch_time_quantiles(trials).toPandas()
    pdf = trials.toPandas()
    for (period, q), row in got.set_index(["rebill_period", "q"]).iterrows():
        values = np.sort(pdf[pdf.rebill_period == period].seconds_watched.to_numpy())
        n = len(values)
        lo = values[max(0, int(np.floor((q - 0.01) * n)) - 1)]
        hi = values[min(n - 1, int(np.ceil((q + 0.01) * n)))]
        assert lo <= row.seconds <= hi


def test_recommendations_acceptance(spark):
    path = data_dir("sf0.01")
    ratings = spark.read.parquet(f"{path}/course_ratings.parquet")
    model, observed = R.fit_factors(ratings)
    recs = R.top_courses(model).toPandas()
    seen = ratings.where("proportionWatched IS NOT NULL").toPandas()
    n_courses = seen.courseId.nunique()
    assert set(recs.userId) == set(seen.userId)
    for _, group in recs.groupby("userId"):
        assert len(group) == min(5, n_courses) and group.courseId.is_unique
        assert list(group.sort_values("rank").rating) == sorted(group.rating, reverse=True)
    rmse = R.fit_rmse(model, observed)
    target = seen.proportionWatched * 100
    assert rmse < np.sqrt(((target - target.mean()) ** 2).mean())
    # The size of the blocks of courses changes nothing.
    small = R.top_courses(model, item_block=7).toPandas()
    keys = ["userId", "rank", "courseId", "rating"]
    assert sorted(map(tuple, small[keys].values)) == sorted(map(tuple, recs[keys].values))
    # Spark's own recommender agrees.
    spark_recs = model.recommendForAllUsers(5).selectExpr("userId", "recommendations[0].courseId AS c").toPandas()
    first = recs[recs["rank"] == 1].set_index("userId").courseId
    agree = (spark_recs.set_index("userId").c == first.reindex(spark_recs.userId).to_numpy()).mean()
    assert agree > 0.99


def test_gender_indicator_with_a_third_value(spark):
    rng = np.random.default_rng(7)
    genders = ["M"] * 30 + ["F"] * 20 + ["X"] * 10
    rows = [
        (i, g, int(a), int(h), int(w), int(r))
        for i, (g, a, h, w, r) in enumerate(
            zip(genders, rng.integers(20, 60, 60), rng.integers(150, 200, 60), rng.integers(50, 110, 60), rng.integers(10, 80, 60))
        )
    ]
    gym = spark.createDataFrame(rows, "CompetitorID long, Gender string, Age int, Height int, Weight int, NoOfReps int")
    got = {r.term: r.coefficient for r in G.fitness_regression(gym, job_dir(spark, "g3")).collect()}
    assert list(got) == ["intercept", "Age", "Height", "Weight", "Gender_M"]
    x = np.array([[1, a, h, w, 1.0 if g == "M" else 0.0] for _, g, a, h, w, _ in rows])
    beta, *_ = np.linalg.lstsq(x, np.array([r[5] for r in rows], dtype=float), rcond=None)
    assert np.allclose(list(got.values()), beta, rtol=1e-6, atol=1e-9)
    vectors = G.cluster_vectors(gym).select("features").collect()
    assert all(len(v.features) == 5 for v in vectors)


def test_category_slots(spark):
    from pyspark.ml import Pipeline

    from courselens.ml.features import one_hot_stages

    train = spark.createDataFrame([(c,) for c in "aaabbc"], "kind string")
    stages, vectors = one_hot_stages(train, ["kind"])
    rows = spark.createDataFrame([(c,) for c in "abcz"], "kind string")
    found = {r.kind: list(r[vectors[0]].toArray()) for r in Pipeline(stages=stages).fit(train).transform(rows).collect()}
    assert found == {"a": [1, 0, 0], "b": [0, 1, 0], "c": [0, 0, 0], "z": [0, 0, 1]}


def test_holdout_predictions(spark):
    ratings = spark.read.parquet(f"{data_dir('sf0.01')}/course_ratings.parquet")
    # Made-up ratings of a user and of a course that nobody else has; each pair falls on one side.
    ratings = ratings.union(spark.createDataFrame([(10**9 + i, 10**6 + i, 0.5) for i in range(40)] * 2, ratings.schema))
    out = job_dir(spark, "holdout")
    got = R.predict_holdout(ratings, out).toPandas()
    rated = ratings.dropna(subset=["proportionWatched"]).toPandas()
    assert sorted(zip(got.userId, got.courseId, got.rating)) == sorted(
        zip(rated.userId, rated.courseId, rated.proportionWatched * 100)
    )
    assert (got.groupby(["userId", "courseId"]).subset.nunique() == 1).all()
    assert 0.15 < (got.subset == "holdout").mean() < 0.25
    train = got[got.subset == "train"]
    known = got.userId.isin(train.userId) & got.courseId.isin(train.courseId)
    assert (got.prediction.notna() == known).all() and not known.all()
    errors = {r.subset: r for r in spark.read.parquet(f"{out}/errors").collect()}
    for subset, rows in got.groupby("subset"):
        seen = rows[rows.prediction.notna()]
        figures = errors[subset]
        assert (figures.ratings, figures.not_predicted) == (len(rows), len(rows) - len(seen))
        assert np.isclose(figures.rmse, np.sqrt(((seen.rating - seen.prediction) ** 2).mean()))
        assert np.isclose(figures.rmse_of_mean, np.sqrt(((seen.rating - train.rating.mean()) ** 2).mean()))
    assert errors["train"].rmse < errors["train"].rmse_of_mean


def test_watchlist_learns_from_earlier_months_only(spark):
    subs = spark.read.parquet(f"{data_dir('sf0.01')}/subscribers.parquet")
    latest = subs.where("is_cancelled = false").selectExpr("max(observation_date)").first()[0]
    is_latest = F.col("observation_date") == latest
    got = S.churn_watchlist(subs, job_dir(spark, "watchlist")).toPandas().set_index("customer_id")
    active = subs.where("is_cancelled = false").where(is_latest).toPandas().set_index("customer_id")
    assert sorted(got.index) == sorted(active.index) and got.index.is_unique
    assert got.probability.between(0, 1).all() and (got.observation_date == latest).all()
    silent = active.next_month_views.fillna(0).eq(0)
    assert silent[got.probability.nlargest(len(got) // 10).index].mean() > silent.mean()
    # Other outcomes in the latest month, and a country that earlier months lack, lose no row and change no score.
    changed = subs.withColumns(
        {
            "next_month_views": F.when(is_latest, F.lit(7)).otherwise(F.col("next_month_views")),
            "country": F.when(is_latest & (F.col("customer_id") == int(got.index[0])), "XX").otherwise(F.col("country")),
        }
    )
    again = S.churn_watchlist(changed, job_dir(spark, "watchlist")).toPandas().set_index("customer_id")
    assert len(again) == len(got)
    assert np.allclose(again.probability[got.index[1:]], got.probability[got.index[1:]], atol=1e-9)
    with pytest.raises(ValueError):
        S.churn_watchlist(subs.where(is_latest), job_dir(spark, "watchlist"))
