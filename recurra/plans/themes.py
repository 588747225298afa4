"""Recurring themes in feedback messages: which ones mark a segment and plan, and which precede leaving."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.functions import WHITESPACE, pct, r2
from recurra.operators.joins import shuffled_join
from recurra.plans import duck
from recurra.plans.gold import silver_frames
from recurra.plans.silver import CLEAN_CUSTOMERS_CTE, CLEAN_FEEDBACKS_CTE, CLEAN_SUBSCRIPTIONS_CTE
from recurra.sources import read_landing

TOP_THEMES = 10
ENTRIES_PER_PART = 50_000
SHORTEST_WORD = 4       # leaves out articles, prepositions and most pronouns in any of the languages
# Words (a letter and the letters and marks after it), and whatever else is not white space.
WORDS_AND_OTHERS = rf"\p{{L}}[\p{{L}}\p{{M}}]*|[^\p{{L}}{WHITESPACE}]+"


def _neighbours(words: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """The distinct pairs of neighbouring words. The words are bound to a variable, as Spark would
    otherwise work them out again at each mention."""
    def pairs(w):
        count = F.greatest(F.size(w) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(w, 1, count), F.slice(w, 2, count), pair))
    return F.transform(F.array(words), pairs)[0]


def feedback_themes(feedbacks: DataFrame, customers: DataFrame, top: int = TOP_THEMES) -> DataFrame:
    """The most frequent themes of each (segment, plan). A theme is a pair of neighbouring longer words
    of a message, in any case, such as "preço valor".

    customers: how many of the pair's customers wrote of it. Themes rank by customers, not by entries,
    because one account may send much of all feedback. share: customers among all of any segment and
    plan who wrote of the theme; a high one marks a theme of this pair in particular. Feedback from
    unknown customers has no segment and stays out."""
    words = F.filter(F.regexp_extract_all(F.lower("message"), F.lit(r"(\p{L}+)")), lambda w: F.length(w) >= SHORTEST_WORD)
    neighbours = _neighbours(words, lambda a, b: F.concat_ws(" ", a, b))
    said = feedbacks.select("customer_id", F.explode(neighbours).alias("theme")).distinct()
    counts = shuffled_join(said, customers.select("customer_id", "segment", "plan"), "customer_id", "inner").groupBy(
        "segment", "plan", "theme").agg(F.count("*").alias("customers"))
    best = Window.partitionBy("segment", "plan").orderBy(F.desc("customers"), "theme")
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    everywhere = counts.groupBy("theme").agg(F.sum("customers").alias("everywhere"))
    return ranked.join(everywhere, "theme").select(
        "segment", "plan", "rank", "theme", "customers", (F.col("customers") / F.col("everywhere")).alias("share"))


def theme_churn_rates(feedbacks: DataFrame, customers: DataFrame, subscriptions: DataFrame, parts: int = 8) -> DataFrame:
    """Churn rate of the customers who wrote of each theme, here any two words with only white space
    between them. What churned customers wrote after their last cancelled subscription ended does not
    count, as it cannot have preceded their leaving; it does where either date is missing.

    Entries are reduced to the earliest date of each customer and theme before they meet the customers,
    so an account that sends much of all feedback is one row for each theme. Customers are dealt into
    parts; more of them need less memory at a time."""
    tokens = F.regexp_extract_all(F.lower("message"), F.lit(f"({WORDS_AND_OTHERS})"))
    pairs = _neighbours(tokens, lambda a, b: F.when(a.rlike(r"^\p{L}") & b.rlike(r"^\p{L}"), F.concat_ws(" ", a, b)))
    themes = feedbacks.select("customer_id", "created_at", F.explode(pairs).alias("theme")).where(F.col("theme").isNotNull())
    themes = themes.repartition(parts, "customer_id")
    first = themes.groupBy("customer_id", "theme").agg(
        F.min("created_at").alias("earliest"), F.bool_or(F.col("created_at").isNull()).alias("undated"))
    left = subscriptions.where("status = 'cancelled'").groupBy("customer_id").agg(F.max("end_date").alias("left_at"))
    known = customers.select("customer_id", (F.coalesce(F.col("status"), F.lit("")) == "churned").alias("churned")).join(left, "customer_id", "left")
    before = ~F.col("churned") | F.col("undated") | F.col("left_at").isNull() | (F.col("earliest") <= F.col("left_at"))
    return shuffled_join(first, known, "customer_id", "inner").where(before).groupBy("theme").agg(
        F.count("*").alias("customers"), F.count_if("churned").alias("churned_customers")).withColumn("churn_rate_pct", r2(pct("churned_customers", "customers")))


def theme_churn_rates_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Churn rates by theme: which themes precede leaving?"""
    customers, subscriptions, feedbacks = silver_frames(spark, source_dir, ctx)
    entries = read_landing(spark, source_dir, "feedbacks").count()      # from the files' own row counts
    return theme_churn_rates(feedbacks, customers, subscriptions, entries // ENTRIES_PER_PART + 1)


def feedback_themes_job(spark: SparkSession, source_dir: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Themes in feedback messages per customer segment and plan."""
    customers, _, feedbacks = silver_frames(spark, source_dir, ctx)
    return feedback_themes(feedbacks, customers)


# ---------------------------------------------------------------- reference SQL (DuckDB)

THEME_CHURN_RATES_SQL = f"""
WITH left_at AS (SELECT customer_id, max(end_date) AS left_at FROM ({CLEAN_SUBSCRIPTIONS_CTE}) WHERE status = 'cancelled' GROUP BY 1),
said AS (SELECT customer_id, created_at, regexp_extract_all(lower(message), {duck.q(WORDS_AND_OTHERS)}) AS t FROM ({CLEAN_FEEDBACKS_CTE})),
pairs AS (SELECT customer_id, created_at, unnest(list_zip(t[:-2], t[2:])) AS p FROM said WHERE len(t) > 1),
themes AS (SELECT customer_id, created_at, p[1] || ' ' || p[2] AS theme FROM pairs WHERE regexp_matches(p[1], '^\\p{{L}}') AND regexp_matches(p[2], '^\\p{{L}}')),
counted AS (SELECT DISTINCT theme, customer_id, coalesce(status = 'churned', false) AS churned
            FROM themes JOIN ({CLEAN_CUSTOMERS_CTE}) c USING (customer_id) LEFT JOIN left_at USING (customer_id)
            WHERE NOT coalesce(status = 'churned' AND themes.created_at > left_at, false))
SELECT theme, count(*)::BIGINT AS customers, count(*) FILTER (WHERE churned)::BIGINT AS churned_customers,
       {duck.r2(duck.pct('count(*) FILTER (WHERE churned)', 'count(*)'))} AS churn_rate_pct
FROM counted GROUP BY theme"""
