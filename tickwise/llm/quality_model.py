"""Document quality from a text classifier and the record of the site it came from.

A logistic regression over telling words and a few text measures gives each
document's evidence. Scores are then averaged per host and per path of a host.
Each average is shrunk towards the level above it (path to host, host to all
documents) by an empirical beta prior, so that sparse sites count for little, and
what remains of the site's deviation is added to the document's log odds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.host_rules import beta_prior
from tickwise.llm.line_dedup import UPPER
from tickwise.llm.skew import salted_lookup
from tickwise.session import checkpoint_root

#: At most about this many labelled documents are used to fit a model, chosen by a hash of their id.
TRAINING_DOCS = 50_000
#: A model looks at this many words, those whose use differs most between the classes.
VOCABULARY = 2_000
MEASURES = ["letters", "capitals", "distinct", "word_length", "log_words"]


def with_features(docs: DataFrame) -> DataFrame:
    """Adds distinct lower-case ``words`` and the text measures to ``text``, which is dropped."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.withColumn("all_words", F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda x: x != "")).withColumns(
        {"chars": F.greatest(F.length(text), F.lit(1)), "capitals": F.length(text) - F.length(F.translate(text, UPPER, ""))})
    letters = F.aggregate("all_words", F.lit(0), lambda n, word: n + F.length(word))
    return (words.withColumns({"words": F.array_distinct("all_words"), "n": F.greatest(F.size("all_words"), F.lit(1)), "n_letters": letters})
            .withColumns({"letters": F.col("n_letters") / F.col("chars"), "capitals": F.col("capitals") / F.col("chars"),
                          "distinct": F.size("words") / F.sqrt("n"), "word_length": F.col("n_letters") / F.col("n"), "log_words": F.log("n")})
            .drop("text", "all_words", "chars", "n", "n_letters"))


@dataclass
class TextModel:
    """A fitted classifier: which words it looks at, and their weights."""

    words: CountVectorizerModel
    weights: LogisticRegressionModel

    def vectors(self, features: DataFrame) -> DataFrame:
        counted = self.words.setInputCol("words").setOutputCol("counts").transform(features)
        return VectorAssembler(inputCols=["counts", *MEASURES], outputCol="features").transform(counted)

    def score(self, features: DataFrame, column: str) -> DataFrame:
        """Adds the probability of class 1 as ``column``."""
        scored = self.weights.setFeaturesCol("features").setProbabilityCol("_p").setRawPredictionCol("_r").setPredictionCol("_c")
        return scored.transform(self.vectors(features)).withColumn(column, vector_to_array("_p")[1]).drop(
            "_p", "_r", "_c", "counts", "features")


def fit(features: DataFrame, label: str) -> TextModel | None:
    """Fit on documents with ``words``, measures and a 0/1 ``label``; None if one class is missing."""
    sizes = {row[label]: row["count"] for row in features.groupBy(label).count().collect()}
    ones, zeros = sizes.get(1, 0), sizes.get(0, 0)
    if not ones or not zeros:
        return None
    uses = features.select(label, F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum(label).alias("hits"))
    rate = ones / (ones + zeros)
    surprise = F.abs(F.col("hits") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n") + 1)
    telling = uses.filter("n >= 5").orderBy(F.desc(surprise), "word").limit(VOCABULARY).select("word").collect()
    session = features.sparkSession.sparkContext
    words = CountVectorizerModel.from_vocabulary([row["word"] for row in telling] or ["-"], inputCol="words", outputCol="counts")
    words.setBinary(True)
    model = TextModel(words, None)
    rows = model.vectors(features).select("features", F.col(label).cast("double").alias("label"))
    rows = rows.coalesce(max(1, session.defaultParallelism))
    model.weights = LogisticRegression(maxIter=50, regParam=0.002).fit(rows)
    return model


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def site_shift(scores: DataFrame, column: str) -> DataFrame:
    """Per ``site`` (host and path): how far its shrunk mean score lies from that of all documents, in log odds."""
    squares = F.sum(F.col("hits") * F.col("hits") / F.col("docs")).alias("squares")
    sizes = [F.count("*").alias("groups"), F.sum("docs").alias("docs"), F.sum("hits").alias("hits"), squares,
             F.sum(F.col("docs").cast("double") * F.col("docs")).alias("doc_squares")]
    paths = scores.groupBy("site", "host").agg(F.count("*").alias("docs"), F.sum(column).alias("hits"))
    hosts = paths.groupBy("host").agg(F.sum("docs").alias("docs"), F.sum("hits").alias("hits"))
    (mean, host_weight), (_, path_weight) = (
        beta_prior(x["groups"], x["docs"] or 0, x["hits"] or 0.0, x["squares"] or 0.0, x["doc_squares"] or 0.0)
        for x in (hosts.agg(*sizes).first(), paths.agg(*sizes).first()))
    host_rate = ((F.col("hits") + mean * host_weight) / (F.col("docs") + host_weight)).alias("host_rate")
    rate = (F.col("hits") + F.col("host_rate") * path_weight) / (F.col("docs") + path_weight)
    return paths.join(hosts.select("host", host_rate), "host").select(
        "site", (log_odds(rate) - log_odds(F.lit(mean))).alias(f"{column}_shift"))


def rate_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """Per document ``doc_id, quality, toxic, kept``.

    ``labels`` has ``doc_id, quality, toxic`` (0, 1 or null) for some documents.
    ``quality`` and ``toxic`` are probabilities; a document is kept when it is
    more likely good than not and more likely harmless than not. A label with a
    single class teaches nothing: every document then gets that class's value, or
    1 for quality and 0 for toxic without any label. Null hosts and paths form
    sites of their own; a null text is judged as an empty one.
    """
    checkpoint_root(docs.sparkSession)
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), host.alias("host"),
                       F.concat_ws("/", host, F.coalesce(F.col(path_col).cast("string"), F.lit(""))).alias("site"),
                       F.col(text_col).alias("text"))
    share = min(1.0, TRAINING_DOCS / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about TRAINING_DOCS short rows, so they go to the texts and not the texts to them.
    known = with_features(rows.join(F.broadcast(chosen.dropDuplicates(["doc_id"]).select("doc_id", "quality", "toxic")), "doc_id")).persist()
    models = {label: fit(known.filter(F.col(label).isNotNull()), label) for label in ("quality", "toxic")}
    usual = {"quality": 1.0, "toxic": 0.0}
    if None in models.values():
        seen = known.agg(*[F.max(label).cast("double").alias(label) for label in models]).first()
        usual = {label: usual[label] if seen[label] is None else seen[label] for label in usual}
    known.unpersist()

    scores = with_features(rows)
    for label, model in models.items():
        scores = model.score(scores, label) if model else scores.withColumn(label, F.lit(usual[label]))
    scores = scores.select("doc_id", "host", "site", *models).checkpoint()
    shifts = site_shift(scores, "quality").join(site_shift(scores, "toxic"), "site")
    joined = salted_lookup(scores, shifts, "site", "doc_id")
    final = {label: 1 / (1 + F.exp(-log_odds(F.col(label)) - F.col(f"{label}_shift"))) for label in models}
    return joined.withColumns(final).select("doc_id", *models, ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("kept"))
