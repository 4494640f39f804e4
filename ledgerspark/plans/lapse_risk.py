"""Which account holders will make no transaction in the coming year.

Each earlier year serves as an example: what an account had done before it,
and whether the account was active in it. A logistic regression learned from
the last ``LEARN_YEARS`` such years gives every account its risk for the year
asked about. Nothing dated in that year or later reaches the model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import booking_year
from ledgerspark.operators.keys import with_key

LEARN_YEARS = 3
# Steps per doubling of a transaction count.
STEPS = 4
TRAITS = ("total", "recent", "quiet", "span")


def _steps(count: Column) -> Column:
    """A count on a logarithmic scale of whole steps, so that few different values exist."""
    return F.round(STEPS * F.log2(1 + count)).cast("int")


def past_and_outcome(tx: DataFrame, years: list[int]) -> DataFrame:
    """Per id and year of ``years`` with an earlier transaction: traits from before it, and ``lapsed``.

    Traits: transactions so far (``total``) and in the year before (``recent``),
    both in logarithmic steps, whole years since the last one (``quiet``) and
    between the first and the last one (``span``).
    """
    dated = tx.select("id", booking_year("transaction_date").alias("year")).where("id IS NOT NULL AND year IS NOT NULL")
    year = F.col("year")
    measures = []
    for y in years:
        before = F.when(year < y, year)
        measures += [F.count(before).alias(f"n{y}"), F.min(before).alias(f"first{y}"), F.max(before).alias(f"last{y}")]
        measures += [F.count_if(year == y - 1).alias(f"recent{y}"), F.count_if(year == y).alias(f"then{y}")]
    per_id = dated.groupBy("id").agg(*measures)
    examples = [
        F.struct(
            F.lit(y).alias("year"),
            _steps(F.col(f"n{y}")).alias("total"),
            _steps(F.col(f"recent{y}")).alias("recent"),
            (y - 1 - F.col(f"last{y}")).alias("quiet"),
            (F.col(f"last{y}") - F.col(f"first{y}")).alias("span"),
            (F.col(f"then{y}") == 0).alias("lapsed"),
        )
        for y in years
    ]
    return per_id.select("id", F.inline(F.array(*examples))).where("total > 0")


def fit_risk(examples: DataFrame) -> Column:
    """A column giving the probability of lapsing from the traits, learned from ``examples``.

    Equal examples are counted before the model sees them. Traits take few
    whole values, so their table stays small however many accounts there are, and
    one task holds it in a fixed order: equal examples give an equal model.
    Without both outcomes among the examples, the risk is their smoothed share.
    """
    cases = examples.groupBy(*TRAITS, F.col("lapsed").cast("double").alias("lapsed")).agg(F.count("*").cast("double").alias("cases"))
    cases = cases.repartition(1).sortWithinPartitions(*TRAITS, "lapsed").persist()
    try:
        outcomes = {r["lapsed"]: r["cases"] for r in cases.groupBy("lapsed").agg(F.sum("cases").alias("cases")).collect()}
        if len(outcomes) < 2:
            return F.lit((outcomes.get(1.0, 0.0) + 1) / (sum(outcomes.values()) + 2))
        vectors = VectorAssembler(inputCols=list(TRAITS), outputCol="traits").transform(cases)
        learner = LogisticRegression(featuresCol="traits", labelCol="lapsed", weightCol="cases", regParam=1e-4, maxIter=100)
        model = learner.fit(vectors)
    finally:
        cases.unpersist()
    terms = [F.col(name) * float(weight) for name, weight in zip(TRAITS, model.coefficients, strict=True)]
    return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(model.intercept)))))


def account_lapse_risk(tx: DataFrame, accounts: DataFrame, year: int = 2021) -> DataFrame:
    """Per holder with a transaction before ``year``: whether none followed in it, and the predicted risk.

    Columns: ``id``, ``lapsed``, ``risk`` (0 to 1). Transactions without a valid
    date or without an account are left out.
    """
    examples = past_and_outcome(tx, list(range(year - LEARN_YEARS, year + 1)))
    holders = with_key(examples, accounts.select("id").distinct(), "id")
    risk = fit_risk(holders.where(F.col("year") < year))
    return holders.where(F.col("year") == year).select("id", "lapsed", risk.alias("risk"))
