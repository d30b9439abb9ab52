"""What customers complain about: the words of negative reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.functions.text import normalize_city, normalize_city_sql
from marketfold.operators.features import REVIEW_SENTIMENT_LABELS_SQL, TRANSLATE_CATEGORIES_SQL


def terms(message: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a message, without
    regard to case, accents, punctuation and line breaks."""
    words = F.filter(F.split(normalize_city(message), " "), lambda word: word != "")
    n_pairs = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, n_pairs), F.slice(words, 2, n_pairs), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def order_categories(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """The distinct ``category_en`` of each order's products. ``categories`` has one
    row per product; a product it lacks is ``unknown``."""
    bought = lines.select("order_id", "product_id").distinct()
    named = bought.join(categories.select("product_id", "category_en"), "product_id", "left")
    return named.select("order_id", F.coalesce("category_en", F.lit("unknown")).alias("category_en")).distinct()


def complaint_terms(reviews: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Terms of negative reviews per product category.

    ``reviews`` are labelled ones with a message (``order_id``, ``sentiment``,
    ``review_comment_message``). A review belongs once to each category in its order.
    Returns ``category_en``, ``term``, ``n_reviews`` of the category with the term,
    ``n_negative`` of them, and ``lift``: how much larger the share of negative
    reviews is among those with the term than in the whole category. Terms that no
    negative review holds are left out.
    """
    is_negative = F.col("sentiment") == "negative"
    said = reviews.select("order_id", is_negative.alias("negative"), terms(F.col("review_comment_message")).alias("terms"))
    filed = said.join(order_categories(lines, categories), "order_id")
    counts = [F.count("*").alias("n_reviews"), F.count_if("negative").alias("n_negative")]
    overall = filed.groupBy("category_en").agg(*counts)
    overall = overall.select("category_en", (F.col("n_negative") / F.col("n_reviews")).alias("negative_share"))
    by_term = filed.select("category_en", "negative", F.explode("terms").alias("term")).groupBy("category_en", "term")
    return (
        by_term.agg(*counts)
        .where("n_negative > 0")
        .join(overall, "category_en")
        .select(
            "category_en",
            "term",
            "n_reviews",
            "n_negative",
            (F.col("n_negative") / F.col("n_reviews") / F.col("negative_share")).alias("lift"),
        )
    )


COMPLAINT_TERMS_SQL = f"""
WITH labels AS ({REVIEW_SENTIMENT_LABELS_SQL}),
cats AS ({TRANSLATE_CATEGORIES_SQL}),
filed AS (
  SELECT DISTINCT r.review_id, r.sentiment, coalesce(c.category_en, 'unknown') AS category_en,
         list_filter(string_split({normalize_city_sql('r.review_comment_message')}, ' '), lambda w: w <> '') AS words
  FROM labels r JOIN order_lines l USING (order_id) LEFT JOIN cats c USING (product_id)),
said AS (
  SELECT DISTINCT review_id, sentiment, category_en, unnest(words || list_transform(
           range(1, greatest(len(words), 1)), lambda i: words[i] || ' ' || words[i + 1])) AS term
  FROM filed),
share AS (
  SELECT category_en, count(*) FILTER (sentiment = 'negative') / count(*) AS negative_share FROM filed GROUP BY ALL)
SELECT category_en, term, count(*) AS n_reviews, count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) FILTER (sentiment = 'negative') / count(*) / any_value(negative_share) AS lift
FROM said JOIN share USING (category_en)
GROUP BY category_en, term HAVING count(*) FILTER (sentiment = 'negative') > 0
"""
