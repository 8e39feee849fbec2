"""Bag-of-words logistic classifier: build, store, load, apply and train.

A model is a stock four-stage ``PipelineModel``: RegexTokenizer (split on
``\\W`` after lower-casing), StopWordsRemover, CountVectorizerModel and
LogisticRegressionModel.  Applying it is a per-row projection: the vocabulary
travels to executors inside the CountVectorizerModel (a broadcast hash map),
so scoring needs no join and no shuffle and works unchanged on streams.

Stored model versions (an intercept, stop words, a threshold and one weight
per vocabulary term) become such a pipeline through the public API: a
logistic regression is fitted with both coefficient bounds pinned to the
stored weights.  Its three training rows have every feature equal to 0, 1
and 2, so each feature's standard deviation is exactly 1 and the bounds come
back unscaled, bit for bit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postscore.functions.columns import class_label
from postscore.functions.text import DEFAULT_STOP_WORDS, tokenize
from postscore.operators.snapshots import current_snapshot, mark_finished, next_snapshot

# Stands in for the vocabulary of a model without terms; no token can contain a space.
NO_TERM = " "
# Where a model store records its active model; no model can have this id.
ACTIVE = "_active"
MODEL_OUTPUTS = ["probability", "prediction", "class"]


@dataclass(frozen=True)
class ModelSpec:
    model_id: str
    intercept: float
    stop_words: tuple[str, ...]
    threshold: float
    terms: tuple[str, ...]
    weights: tuple[float, ...]


def load_spec(versions: DataFrame, terms: DataFrame, model_id: str) -> ModelSpec:
    """Read one model version and its weights to the driver.

    A model's terms are bounded by the vocabulary size it was trained with.
    """
    rows = versions.where(F.col("model_id") == model_id).collect()
    if len(rows) != 1:
        raise ValueError(f"model {model_id!r}: expected one version row, found {len(rows)}")
    version = rows[0]
    picked = (
        terms.where(F.col("model_id") == model_id)
        .select("term", "term_index", "weight")
        .dropDuplicates(["term"])
        .orderBy("term_index")
        .collect()
    )
    return ModelSpec(
        model_id=model_id,
        intercept=float(version["intercept"]),
        stop_words=tuple(version["stop_words"] or ()),
        threshold=float(version["threshold"]),
        terms=tuple(r["term"] for r in picked),
        weights=tuple(float(r["weight"]) for r in picked),
    )


def text_stages(stop_words: Sequence[str]) -> list[Transformer]:
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern="\\W", gaps=True, toLowercase=True, minTokenLength=1
    )
    remover = StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=list(stop_words), caseSensitive=False)
    return [tokenizer, remover]


def pinned_classifier(spark: SparkSession, weights: Sequence[float], intercept: float, threshold: float):
    """A LogisticRegressionModel with exactly these coefficients and intercept."""
    n = len(weights)
    rows = [(Vectors.dense([float(k)] * n), float(label)) for k, label in ((0, 0), (1, 1), (2, 0))]
    train = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    lr = LogisticRegression(
        maxIter=1,
        regParam=0.0,
        family="binomial",
        threshold=threshold,
        lowerBoundsOnCoefficients=Matrices.dense(1, n, list(weights)),
        upperBoundsOnCoefficients=Matrices.dense(1, n, list(weights)),
        lowerBoundsOnIntercepts=Vectors.dense([intercept]),
        upperBoundsOnIntercepts=Vectors.dense([intercept]),
    )
    return lr.fit(train)


def build_pipeline(spark: SparkSession, spec: ModelSpec) -> PipelineModel:
    terms, weights = list(spec.terms), list(spec.weights)
    if not terms:
        terms, weights = [NO_TERM], [0.0]
    vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol="filtered", outputCol="features")
    classifier = pinned_classifier(spark, weights, spec.intercept, spec.threshold)
    return PipelineModel(stages=[*text_stages(spec.stop_words), vectorizer, classifier])


class ModelStore:
    """Saved pipelines on shared storage: per model id, numbered versions of which the last counts.

    One version of one model can be the active one.  Which one is a record of its own: a new record
    takes effect as a whole once it is finished, for all applications that use the store.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, model_id: str) -> str:
        return f"{self.root}/{model_id}"

    def has(self, model_id: str) -> bool:
        return current_snapshot(SparkSession.active(), self.path(model_id)) is not None

    def save(self, model_id: str, model: PipelineModel) -> str:
        """Save as the id's next version; earlier ones stay, and half-written ones are never loaded."""
        if model_id == ACTIVE:
            raise ValueError(f"{ACTIVE!r} is no name for a model")
        spark = SparkSession.active()
        target = next_snapshot(spark, self.path(model_id))
        model.write().save(target)
        mark_finished(spark, target)
        return target

    def load(self, model_id: str) -> PipelineModel:
        saved = current_snapshot(SparkSession.active(), self.path(model_id))
        if saved is None:
            raise ValueError(f"no model {model_id!r} in {self.root}")
        return PipelineModel.load(saved)

    def promote(self, model_id: str) -> None:
        """Make the model's last version the active one, whatever is saved later."""
        spark = SparkSession.active()
        saved = current_snapshot(spark, self.path(model_id))
        if saved is None:
            raise ValueError(f"no model {model_id!r} in {self.root}")
        record = spark.createDataFrame([(saved.removeprefix(f"{self.root}/"),)], "version string")
        record.coalesce(1).write.json(next_snapshot(spark, self.path(ACTIVE)))

    def active(self) -> str | None:
        """The promoted version as ``<model id>/<version>``, or null if there is none."""
        spark = SparkSession.active()
        record = current_snapshot(spark, self.path(ACTIVE))
        return None if record is None else spark.read.schema("version string").json(record).first()["version"]

    def load_active(self) -> PipelineModel:
        version = self.active()
        if version is None:
            raise ValueError(f"no model in {self.root} is active")
        return PipelineModel.load(f"{self.root}/{version}")


def check_input(df: DataFrame) -> None:
    """Refuse input without ``text`` or already holding the model's output columns."""
    if "text" not in df.columns:
        raise ValueError("the input has no text column")
    clash = [c for c in MODEL_OUTPUTS if c in df.columns]
    if clash:
        raise ValueError(f"the input already has model output columns {clash}")


def check_classifier(scored: DataFrame) -> None:
    """Refuse a model that does not add prediction and probability."""
    missing = [c for c in ("prediction", "probability") if c not in scored.columns]
    if missing:
        raise ValueError(f"the model does not produce {missing}")


def classify(df: DataFrame, model: Transformer) -> DataFrame:
    """Score rows with a binary text classifier.

    Keeps the input columns and adds ``probability`` as {type: 1, values:
    [P(REAL), P(FAKE)]} (how a dense vector looks on the wire), ``prediction``
    and ``class``.  Intermediate columns of the model's stages are dropped.
    Rows must have non-null text; split the others off first.  The check of
    the model's output happens when the plan is built, before any data moves.
    """
    check_input(df)
    scored = model.transform(df)
    check_classifier(scored)
    probability = F.struct(
        F.lit(1).cast("bigint").alias("type"), vector_to_array(F.col("probability")).alias("values")
    )
    return scored.select(
        *[F.col(c) for c in df.columns],
        probability.alias("probability"),
        F.col("prediction"),
        class_label(F.col("prediction")).alias("class"),
    )


def flatten_probability(df: DataFrame) -> DataFrame:
    """Replace the probability struct by its second element, P(FAKE), moved to the end."""
    p = F.get(F.col("probability")["values"], 1)
    return df.withColumn("__p", p).drop("probability").withColumnRenamed("__p", "probability")


def fit_vocabulary(
    docs: DataFrame,
    text: str = "text",
    stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
    min_df: int = 5,
    size: int = 10_000,
) -> DataFrame:
    """Terms in at least ``min_df`` rows, then the ``size`` with the highest total count.

    Ties are broken by term (code-point order), so the result does not depend
    on partitioning.  One shuffle: each row contributes (term, 1, 0) per
    occurrence and (term, 0, 1) per distinct term, and partial sums combine
    before the exchange.  The top-k is a bounded take, not a global sort.
    """
    stops = F.array(*[F.lit(w) for w in stop_words])
    tokens = F.filter(tokenize(F.col(text)), lambda t: ~F.array_contains(stops, t))
    base = docs.where(F.col(text).isNotNull()).select(tokens.alias("tokens"))
    occurrences = base.select(F.explode("tokens").alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))
    presence = base.select(F.explode(F.array_distinct("tokens")).alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))
    counts = (
        occurrences.unionByName(presence)
        .groupBy("term")
        .agg(F.sum("o").cast("bigint").alias("tf"), F.sum("d").cast("bigint").alias("df"))
        .where(F.col("df") >= min_df)
    )
    top = counts.orderBy(F.col("tf").desc(), F.col("term").asc()).limit(size)
    # The window sees at most ``size`` rows, so one task is bounded.
    rank = Window.orderBy(F.col("tf").desc(), F.col("term").asc())
    return top.select(
        "term", (F.row_number().over(rank) - 1).cast("int").alias("term_index"), "tf", "df"
    )


@dataclass(frozen=True)
class TrainingSettings:
    stop_words: tuple[str, ...] = tuple(DEFAULT_STOP_WORDS)
    min_df: int = 5
    vocab_size: int = 10_000
    reg_param: float = 0.3
    max_iter: int = 20
    threshold: float = 0.5


def train_classifier(train: DataFrame, settings: TrainingSettings = TrainingSettings()) -> PipelineModel:
    """Fit the four-stage production recipe on rows of (text, label), label 1.0 = FAKE.

    The vocabulary comes from ``fit_vocabulary`` (deterministic ties); the
    regression is MLlib's distributed L-BFGS with standardized features.
    """
    spark = train.sparkSession
    vocab_rows = (
        fit_vocabulary(train, "text", settings.stop_words, settings.min_df, settings.vocab_size)
        .orderBy("term_index")
        .collect()
    )
    if not vocab_rows:
        raise ValueError(f"no term occurs in {settings.min_df} training rows; the vocabulary would be empty")
    vectorizer = CountVectorizerModel.from_vocabulary(
        [r["term"] for r in vocab_rows], inputCol="filtered", outputCol="features"
    )
    stages = [*text_stages(settings.stop_words), vectorizer]
    features = PipelineModel(stages=stages).transform(train.select("text", "label"))
    features = features.select("features", "label").persist()
    try:
        lr = LogisticRegression(
            regParam=settings.reg_param,
            elasticNetParam=0.0,
            maxIter=settings.max_iter,
            threshold=settings.threshold,
            standardization=True,
            fitIntercept=True,
        )
        classifier = lr.fit(features)
    finally:
        features.unpersist()
    return PipelineModel(stages=[*stages, classifier])


def production_estimator(settings: TrainingSettings = TrainingSettings()) -> Pipeline:
    """The recipe as an unfitted Pipeline, for cross-validation."""
    return Pipeline(
        stages=[
            *text_stages(settings.stop_words),
            CountVectorizer(inputCol="filtered", outputCol="features", minDF=settings.min_df, vocabSize=settings.vocab_size),
            LogisticRegression(regParam=settings.reg_param, maxIter=settings.max_iter, threshold=settings.threshold),
        ]
    )


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "rawPrediction") -> float | None:
    """Exact ROC AUC: ties count one half (no down-sampling of the curve).

    Null when either class is absent.  Distributed: scores are sorted across
    partitions and only per-partition totals reach the driver.
    """
    counts = scored.agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).alias("neg"),
    ).first()
    if not counts or not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored))


def classify_many(df: DataFrame, models: dict[str, Transformer]) -> DataFrame:
    """Score rows with several models in one pass.

    The pipelines are chained in a single projection over one scan; each
    model's output lands in a ``scores`` array of {model_id, probability
    (P(FAKE)), prediction, class}, one entry per model, in the given order.
    Expand it with ``explode_outer``: a plain explode makes the optimizer
    infer a size filter that can run the models before the rows without
    text are filtered out.
    """
    current = df
    entries = []
    for i, (model_id, model) in enumerate(models.items()):
        scored = classify(current, model)
        p, pred, cls = f"__p{i}", f"__prediction{i}", f"__class{i}"
        current = scored.select(
            *current.columns,
            F.get(F.col("probability.values"), 1).alias(p),
            F.col("prediction").alias(pred),
            F.col("class").alias(cls),
        )
        entries.append(
            F.struct(
                F.lit(model_id).alias("model_id"),
                F.col(p).alias("probability"),
                F.col(pred).alias("prediction"),
                F.col(cls).alias("class"),
            )
        )
    return current.select(*df.columns, F.array(*entries).alias("scores"))


def classify_by_id(df: DataFrame, models: dict[str, Transformer], model_id: str = "model_id") -> DataFrame:
    """Score each row with the model that its ``model_id`` names, in one pass.

    Adds ``probability`` (P(FAKE)), ``prediction`` and ``class``; they are null where the id is null or
    not among ``models``.  A model sees an empty text in place of the other models' rows.
    """
    current, scores = df.withColumn("__text", F.col("text")), []
    for i, (name, model) in enumerate(models.items()):
        own = F.col(model_id).eqNullSafe(F.lit(name))
        columns = current.columns
        text = F.when(own, F.coalesce("__text", F.lit(""))).otherwise("")
        score = F.struct(F.get(F.col("probability.values"), 1).alias("probability"), "prediction", "class")
        current = classify(current.withColumn("text", text), model).select(*columns, F.when(own, score).alias(f"__score{i}"))
        scores.append(F.col(f"__score{i}"))
    nothing = F.lit(None).cast("struct<probability: double, prediction: double, class: string>")
    scored = current.withColumn("__score", F.coalesce(*scores, nothing)).withColumn("text", F.col("__text"))
    return scored.select(*df.columns, "__score.probability", "__score.prediction", "__score.class")
