"""Review sentiment from message text with a Spark ML pipeline.

Messages are lower-cased and accent-folded, split into words (emoji kept as
tokens), extended with word pairs, hashed into a fixed-size count vector and
classified by multinomial naive Bayes. Training is a single distributed
aggregation of per-class feature counts, so it costs one pass over the
reviews; the model is a fixed-size table whatever their number. Messages
are short stock phrases with noisy labels, where naive Bayes generalizes
better than logistic regression from a few hundred examples.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.text import fold_accents

FEATURES = 1 << 14


def clean_text(col: str) -> F.Column:
    """Lower case, accents folded, line breaks as spaces."""
    return F.regexp_replace(fold_accents(F.lower(F.col(col))), r"[\r\n]+", " ")


def sentiment_pipeline(label_col: str = "sentiment") -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s\p{P}]+", toLowercase=False),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=FEATURES),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=FEATURES),
            VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
            NaiveBayes(modelType="multinomial", smoothing=1.0),
        ]
    )


def train_and_predict(labeled: DataFrame, is_holdout: F.Column, text_col: str = "review_comment_message") -> DataFrame:
    """Fit on the rows where ``is_holdout`` is false and predict the rest.

    Returns review_id, predicted and actual for the holdout rows."""
    rows = labeled.select("review_id", "sentiment", clean_text(text_col).alias("text"), is_holdout.alias("_holdout"))
    train = rows.where(~F.col("_holdout"))
    test = rows.where(F.col("_holdout"))
    model = sentiment_pipeline().fit(train)
    indexer = model.stages[0]
    labels = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = labels.transform(model.transform(test))
    return scored.select("review_id", "predicted", F.col("sentiment").alias("actual"))


def holdout_by_review_id(review_id: str = "review_id") -> F.Column:
    """Reviews whose id ends in hex digit 0, 1 or 2."""
    return F.lower(F.substring(F.col(review_id), -1, 1)).isin("0", "1", "2")
