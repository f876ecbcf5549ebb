"""What customers write about in their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import ratio
from marketlens.operators.views import unique_rows


def words_of(text: str) -> Column:
    """The words of a text in lower case: letters of any script with the letters and combining marks that follow.

    A missing text has none. Words are cut out before their case changes, as
    that may turn one letter into a letter and a mark.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    return F.transform(found, F.lower)


def review_words(reviews: DataFrame) -> DataFrame:
    """Every word of the scored reviews: how many have it, and how many of these are negative (a score up to 2).

    A review counts once for each word of its title or message.
    """
    scored = unique_rows(reviews, "order_reviews", ["review_score", "review_comment_title", "review_comment_message"]).filter(
        "review_score is not null")
    words = F.array_distinct(F.concat(words_of("review_comment_title"), words_of("review_comment_message")))
    negative = F.count_if(F.col("review_score") <= 2)
    return scored.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), negative.alias("negative_reviews"),
        ratio(negative, F.count(F.lit(1)), 4, "decimal(12,4)").alias("negative_rate"))
