"""Training, evaluation and model review over the labelled posts.

Fitting and evaluation are MLlib's distributed implementations: L-BFGS
gradient aggregation for the regression, a distributed sort for the ROC
curve.  Only fitted parameters and single summary numbers reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscore.functions.text import DEFAULT_STOP_WORDS, model_tokens
from postscore.operators.model import (
    TrainingSettings,
    area_under_roc,
    classify,
    classify_many,
    fit_vocabulary as fit_terms,
    production_estimator,
    train_classifier,
)
from postscore.operators.rules import load_rules, matched_rules, with_tokens
from postscore.plans.common import (
    BARE_SCORING_SQL,
    CAND_SCORING_SQL,
    CANDIDATE_MODEL,
    PROD_SCORING_SQL,
    PRODUCTION_MODEL,
    fake_share,
    model_ids,
    model_store,
    stored_model,
    stored_name,
    valid_documents,
)
from postscore.sources.tables import read_table

HOLDOUT_MODULUS = 5
REG_GRID = [0.01, 0.03, 0.1, 0.3, 1.0]
FOLDS = 3
RETRAINED = "retrained"


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with text and label; a row landed twice (same post_id) counts once."""
    posts = read_table(spark, tables_dir, "training_posts").dropDuplicates(["post_id"])
    return posts.where(F.col("text").isNotNull() & F.col("label").isNotNull())


def _held_out() -> F.Column:
    return F.col("post_id") % HOLDOUT_MODULUS == 0


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of the classifier: terms in at least 5 posts, the 10,000 most frequent."""
    posts = read_table(spark, tables_dir, "training_posts").dropDuplicates(["post_id"])
    return fit_terms(posts, "text", DEFAULT_STOP_WORDS, min_df=5, size=10_000)


def _p(df: DataFrame) -> DataFrame:
    return df.withColumn("p", F.get(F.col("probability.values"), 1))


def train_production_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the four-stage recipe on the training split, save it, and report held-out AUC.

    The saved model is loaded back and must score the held-out rows exactly
    as the fitted one did.
    """
    posts = labelled_posts(spark, tables_dir).select("post_id", "text", "label")
    train, test = posts.where(~_held_out()), posts.where(_held_out())
    model = train_classifier(train)
    store = model_store(spark, tables_dir)
    store.save("production", model)
    reloaded = store.load("production")
    fitted = _p(classify(test, model)).select("post_id", F.col("p").alias("p_fit"))
    loaded = _p(classify(test, reloaded)).select("post_id", F.col("p").alias("p_loaded"))
    mismatches = fitted.join(loaded, "post_id").where(~F.col("p_fit").eqNullSafe(F.col("p_loaded"))).limit(1).count()
    if mismatches:
        raise RuntimeError("the reloaded model scores differently from the fitted one")
    auc = area_under_roc(_p(classify(test, reloaded)), score="p")
    vocab_size = len(model.stages[2].vocabulary)
    counts = posts.agg(
        F.sum((~_held_out()).cast("long")).alias("n_train"), F.sum(_held_out().cast("long")).alias("n_test")
    )
    return counts.select(
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.lit(vocab_size).cast("int").alias("vocab_size"),
        F.lit(auc).cast("double").alias("auc"),
    )


def retrain_and_promote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the production recipe anew, and make the better of it and the production model the active one.

    Both are judged by their AUC on held-out posts; an equal one changes nothing.  The new model is
    saved in any case, next to all earlier ones.  ``common.active_model`` loads the active model in
    later applications, without training.
    """
    posts = labelled_posts(spark, tables_dir).select("post_id", "text", "label").where(F.col("label").isin(0.0, 1.0))
    test = posts.where(_held_out())
    store = model_store(spark, tables_dir)
    store.save(RETRAINED, train_classifier(posts.where(~_held_out())))
    names = {PRODUCTION_MODEL: stored_name(spark, tables_dir, PRODUCTION_MODEL), RETRAINED: RETRAINED}
    auc = {model: area_under_roc(store.load(name).transform(test)) for model, name in names.items()}
    better = auc[RETRAINED] is not None and auc[RETRAINED] > auc[PRODUCTION_MODEL]
    active = RETRAINED if better else PRODUCTION_MODEL
    store.promote(names[active])
    n_test = test.count()
    rows = [(model, n_test, auc[model], model == active) for model in names]
    return spark.createDataFrame(rows, "model string, n_test bigint, auc double, is_active boolean")


def alternative_estimator() -> Pipeline:
    """Multinomial naive Bayes over hashed word unigrams and bigrams.

    Reads ``text`` and adds ``prediction`` and ``probability`` like the
    production model, so the same scoring job can run it.
    """
    words = SQLTransformer(statement=f"SELECT *, {_sql_tokens()} AS words FROM __THIS__")
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    both = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS grams FROM __THIS__")
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 18)
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial")
    return Pipeline(stages=[words, bigrams, both, tf, nb])


def _sql_tokens() -> str:
    return "regexp_extract_all(lower(text), '[a-z0-9_]+', 0)"


def train_alternative_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a second model family, save it, score raw_documents with it, and report held-out AUC."""
    posts = labelled_posts(spark, tables_dir).select("post_id", "text", "label")
    train, test = posts.where(~_held_out()), posts.where(_held_out())
    model = alternative_estimator().fit(train)
    store = model_store(spark, tables_dir)
    store.save("alternative", model)
    reloaded = store.load("alternative")
    auc = area_under_roc(_p(classify(test, reloaded)), score="p")
    # The saved model runs through the same scoring step as the production model.
    docs = valid_documents(spark, tables_dir, ["document_id"]).select("msg_partition", "msg_offset", "document_id", "text")
    classify(docs, reloaded).write.format("noop").mode("overwrite").save()
    counts = posts.agg(
        F.sum((~_held_out()).cast("long")).alias("n_train"), F.sum(_held_out().cast("long")).alias("n_test")
    )
    return counts.select(
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.lit(auc).cast("double").alias("auc"),
    )


def cross_source_generalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on tweets only (as production did), then AUC on held-out rows of each source."""
    posts = labelled_posts(spark, tables_dir).select("post_id", "text", "label", "source")
    train = posts.where(~_held_out() & (F.col("source") == "twitter"))
    model = train_classifier(train)
    test = _p(classify(posts.where(_held_out()), model)).persist()
    try:
        counts = test.groupBy("source").agg(F.count("*").alias("n")).collect()
        rows = []
        for r in sorted(counts, key=lambda r: (r["source"] is None, r["source"] or "")):
            group = test.where(F.col("source").eqNullSafe(F.lit(r["source"])))
            rows.append((r["source"], int(r["n"]), area_under_roc(group, score="p")))
    finally:
        test.unpersist()
    return spark.createDataFrame(rows, "source string, n bigint, auc double")


def tune_regularization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the L2 penalty by 3-fold cross-validated AUC over a grid; one row per value tried.

    A post's id decides its fold, so a partition that is computed again keeps its posts apart.
    """
    fold = F.pmod(F.xxhash64("post_id"), F.lit(FOLDS)).cast("int")
    posts = labelled_posts(spark, tables_dir).select("text", "label", fold.alias("fold"))
    estimator = production_estimator(TrainingSettings())
    lr = estimator.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_GRID).build()
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, numFolds=FOLDS, foldCol="fold", parallelism=2
    )
    fitted = cv.fit(posts)
    best = max(range(len(REG_GRID)), key=lambda i: fitted.avgMetrics[i])
    rows = [(REG_GRID[i], float(fitted.avgMetrics[i]), i == best) for i in range(len(REG_GRID))]
    return spark.createDataFrame(rows, "reg_param double, mean_auc double, chosen boolean")


def rule_precision_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream rule, the labelled posts it matches and the share of them labelled FAKE.

    Posts carry no retweet or reply flags, so only a rule's terms and language count.
    """
    table = read_table(spark, tables_dir, "stream_rules")
    posts = with_tokens(labelled_posts(spark, tables_dir).select("label", "lang", "text"), F.col("text"), "tokens")
    matched = matched_rules(load_rules(table), F.col("tokens"), F.col("lang"), F.lit(False), F.lit(False))
    counts = posts.select("label", F.explode(matched["id"]).alias("rule_id")).groupBy("rule_id").agg(
        F.count("*").alias("n_posts"), F.count_if(F.col("label") == 1.0).alias("n_fake")
    )
    rules = table.select(F.col("id").alias("rule_id"), "tag")
    return rules.join(counts, "rule_id", "left").select(
        "rule_id",
        "tag",
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        F.coalesce("n_fake", F.lit(0)).cast("bigint").alias("n_fake"),
        fake_share("n_fake", "n_posts").alias("fake_share"),
    )


def _scored_posts(spark: SparkSession, tables_dir: str, model_id: str) -> DataFrame:
    posts = labelled_posts(spark, tables_dir).select("post_id", "text", "label")
    return _p(classify(posts, stored_model(spark, tables_dir, model_id)))


def evaluate_production_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the production model on all labelled posts: AUC, accuracy and log loss."""
    model = stored_model(spark, tables_dir, PRODUCTION_MODEL)
    posts = labelled_posts(spark, tables_dir).select("post_id", "text", "label")
    auc = area_under_roc(model.transform(posts), score="rawPrediction")
    scored = _scored_posts(spark, tables_dir, PRODUCTION_MODEL)
    q = F.when(F.col("label") == 1.0, F.col("p")).otherwise(1 - F.col("p"))
    stats = scored.agg(
        F.count("*").alias("n"),
        F.sum((F.col("label") == 1.0).cast("long")).alias("n_fake"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(q, F.lit(1e-15)))).alias("log_loss"),
    )
    return stats.select(
        "n", F.coalesce("n_fake", F.lit(0)).cast("bigint").alias("n_fake"), F.lit(auc).cast("double").alias("auc"), "accuracy", "log_loss"
    )


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts (label x prediction) of every stored model version on the labelled posts.

    All models score each post in one pass; the counts are one aggregation.
    """
    models = {m: stored_model(spark, tables_dir, m) for m in model_ids(spark, tables_dir)}
    posts = labelled_posts(spark, tables_dir).select("post_id", "text", "label")
    scores = classify_many(posts, models).select("label", F.explode_outer("scores").alias("s"))
    return scores.groupBy(F.col("s.model_id").alias("model_id"), "label", F.col("s.prediction").alias("prediction")).agg(
        F.count("*").alias("n_rows")
    )


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenth of predicted FAKE probability: rows, mean probability and observed FAKE rate."""
    scored = _scored_posts(spark, tables_dir, PRODUCTION_MODEL)
    bin_ = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return scored.groupBy(bin_.alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg("p").alias("mean_p"),
        F.avg((F.col("label") == 1.0).cast("double")).alias("fake_rate"),
    )


def term_label_log_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in at least 20 labelled posts ranked by smoothed log odds of a FAKE label."""
    posts = labelled_posts(spark, tables_dir).select("label", model_tokens(F.col("text"), DEFAULT_STOP_WORDS).alias("tokens"))
    totals = posts.agg(
        F.sum((F.col("label") == 1.0).cast("long")).alias("F"), F.sum((F.col("label") == 0.0).cast("long")).alias("R")
    ).first()
    n_fake_rows, n_real_rows = F.lit(totals["F"] or 0), F.lit(totals["R"] or 0)
    terms = posts.select("label", F.explode(F.array_distinct("tokens")).alias("term"))
    counts = terms.groupBy("term").agg(
        F.count("*").alias("n_rows"),
        F.sum((F.col("label") == 1.0).cast("long")).alias("n_fake"),
        F.sum((F.col("label") == 0.0).cast("long")).alias("n_real"),
    ).where(F.col("n_rows") >= 20)
    log_odds = F.log((F.col("n_fake") + 1) / (n_fake_rows - F.col("n_fake") + 1)) - F.log(
        (F.col("n_real") + 1) / (n_real_rows - F.col("n_real") + 1)
    )
    return counts.select("term", "n_fake", "n_real", log_odds.alias("log_odds"))


def training_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical training texts labelled both FAKE and REAL."""
    posts = labelled_posts(spark, tables_dir)
    agg = posts.groupBy("text").agg(
        F.count("*").alias("n_rows"),
        F.sum((F.col("label") == 1.0).cast("long")).alias("n_fake"),
        F.sum((F.col("label") == 0.0).cast("long")).alias("n_real"),
    )
    return agg.where((F.col("n_fake") > 0) & (F.col("n_real") > 0))


def model_weight_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms added, dropped and reweighted between the production and candidate models."""
    terms = read_table(spark, tables_dir, "model_terms")
    a = terms.where(F.col("model_id") == PRODUCTION_MODEL).select("term", F.col("weight").alias("weight_a")).dropDuplicates(["term"])
    b = terms.where(F.col("model_id") == CANDIDATE_MODEL).select("term", F.col("weight").alias("weight_b")).dropDuplicates(["term"])
    joined = a.join(b, "term", "full_outer")
    change = (
        F.when(F.col("weight_a").isNull(), F.lit("added"))
        .when(F.col("weight_b").isNull(), F.lit("dropped"))
        .when(F.col("weight_a") != F.col("weight_b"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select("term", "weight_a", "weight_b", change.alias("change"), (F.col("weight_b") - F.col("weight_a")).alias("delta"))


# Reference SQL (DuckDB) over the landed tables, used by the tests.
LABEL_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) * FROM training_posts WHERE text IS NOT NULL AND label IS NOT NULL)
SELECT text, count(*) AS n_rows, count(*) FILTER (WHERE label = 1.0) AS n_fake,
       count(*) FILTER (WHERE label = 0.0) AS n_real
FROM p GROUP BY ALL HAVING n_fake > 0 AND n_real > 0
"""

MODEL_WEIGHT_DIFF_SQL = """
WITH a AS (SELECT DISTINCT term, weight FROM model_terms WHERE model_id = 'prod_m3'),
     b AS (SELECT DISTINCT term, weight FROM model_terms WHERE model_id = 'cand_m4')
SELECT coalesce(a.term, b.term) AS term, a.weight AS weight_a, b.weight AS weight_b,
       CASE WHEN a.term IS NULL THEN 'added' WHEN b.term IS NULL THEN 'dropped'
            WHEN a.weight <> b.weight THEN 'changed' ELSE 'same' END AS change,
       b.weight - a.weight AS delta
FROM a FULL OUTER JOIN b ON a.term = b.term
"""

TRAINING_VOCABULARY_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) * FROM training_posts WHERE text IS NOT NULL),
tok AS (
    SELECT post_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM p
), kept AS (
    SELECT * FROM tok WHERE term NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the')
), c AS (
    SELECT term, count(*) AS tf, count(DISTINCT post_id) AS df FROM kept GROUP BY ALL HAVING count(DISTINCT post_id) >= 5
)
SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, tf, df
FROM c ORDER BY tf DESC, term LIMIT 10000
"""

SCORED_POSTS_CTE = """
WITH labelled AS (SELECT DISTINCT ON (post_id) * FROM training_posts WHERE text IS NOT NULL AND label IS NOT NULL),
scoring_input AS (SELECT post_id AS row_key, text, label FROM labelled),
"""

CONFUSION_MATRIX_SQL = SCORED_POSTS_CTE + PROD_SCORING_SQL + "," + CAND_SCORING_SQL + "," + BARE_SCORING_SQL + """,
s AS (
    SELECT 'prod_m3' AS model_id, * FROM scores_prod_m3 UNION ALL SELECT 'cand_m4', * FROM scores_cand_m4
    UNION ALL SELECT 'bare_m0', * FROM scores_bare_m0
)
SELECT s.model_id, i.label, CASE WHEN s.p > s.threshold THEN 1.0 ELSE 0.0 END AS prediction, count(*) AS n_rows
FROM scoring_input i JOIN s USING (row_key) GROUP BY ALL
"""

CALIBRATION_SQL = SCORED_POSTS_CTE + PROD_SCORING_SQL + """
SELECT CAST(least(floor(s.p * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows, avg(s.p) AS mean_p,
       avg(CASE WHEN i.label = 1.0 THEN 1.0 ELSE 0.0 END) AS fake_rate
FROM scoring_input i JOIN scores_prod_m3 s USING (row_key) GROUP BY ALL
"""

PRODUCTION_QUALITY_SQL = SCORED_POSTS_CTE + PROD_SCORING_SQL + """,
z AS (SELECT i.label, s.p, ln(s.p / (1 - s.p)) AS z FROM scoring_input i JOIN scores_prod_m3 s USING (row_key)),
ranked AS (SELECT *, rank() OVER (ORDER BY z) + (count(*) OVER (PARTITION BY z) - 1) / 2.0 AS r FROM z)
SELECT count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS n_fake,
       (sum(r) FILTER (WHERE label = 1.0) - count(*) FILTER (WHERE label = 1.0) * (count(*) FILTER (WHERE label = 1.0) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 1.0) * count(*) FILTER (WHERE label = 0.0)) AS auc,
       avg(CASE WHEN (p > 0.5) = (label = 1.0) THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(greatest(CASE WHEN label = 1.0 THEN p ELSE 1 - p END, 1e-15))) AS log_loss
FROM ranked
"""

TERM_LOG_ODDS_SQL = """
WITH labelled AS (SELECT DISTINCT ON (post_id) * FROM training_posts WHERE text IS NOT NULL AND label IS NOT NULL),
totals AS (SELECT count(*) FILTER (WHERE label = 1.0) AS f, count(*) FILTER (WHERE label = 0.0) AS r FROM labelled),
t AS (SELECT DISTINCT post_id, label, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM labelled),
c AS (
    SELECT term, count(*) AS n_rows, count(*) FILTER (WHERE label = 1.0) AS n_fake, count(*) FILTER (WHERE label = 0.0) AS n_real
    FROM t WHERE term NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the') GROUP BY term HAVING count(*) >= 20
)
SELECT term, n_fake, n_real,
       ln((n_fake + 1) / (totals.f - n_fake + 1)) - ln((n_real + 1) / (totals.r - n_real + 1)) AS log_odds
FROM c, totals
"""

RULE_PRECISION_SQL = """
WITH posts AS (
    SELECT label, lang, regexp_extract_all(lower(text), '[a-z0-9_]+') AS tokens
    FROM (SELECT DISTINCT ON (post_id) * FROM training_posts) WHERE text IS NOT NULL AND label IS NOT NULL
), hits AS (
    SELECT r.id, p.label FROM stream_rules r
    JOIN posts p ON list_has_any(p.tokens, list_transform(r.any_terms, lambda x: lower(x)))
                AND (r.lang IS NULL OR r.lang = p.lang)
)
SELECT r.id AS rule_id, r.tag, count(h.id) AS n_posts, count(*) FILTER (WHERE h.label = 1) AS n_fake,
       CASE WHEN count(h.id) > 0 THEN count(*) FILTER (WHERE h.label = 1) / count(h.id) END AS fake_share
FROM stream_rules r LEFT JOIN hits h ON h.id = r.id GROUP BY r.id, r.tag
"""
