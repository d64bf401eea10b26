"""Learn item name to company from the catalog, and forecast issues.

The company model is a weighted word vote trained with Spark aggregations.
Each word of a catalog name (upper case, space runs collapsed) votes for the
companies it appears under, in proportion to how often it appears under each,
weighted by its inverse document frequency log(N / n_w): a brand word found
in few entries decides, while pack words found everywhere only break ties.

A pack word such as TAB votes for nearly every company. So an item is paired only
with the companies of its rare words, and its common words add their votes for
those. Any other company gets votes from the common words alone, and the best of
these is found once for all items with the same common words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.text import first_token, spelling_form
from stockledger.session import work_dir


#: A word found under more companies than this is common. The predictions do not depend on it.
RARE_WORD_COMPANIES = 16


def name_words(name: Column) -> Column:
    return F.array_distinct(F.split(spelling_form(name), " "))


def labelled_entries(catalog: DataFrame) -> DataFrame:
    """Catalog entries with a company: the model's labelled examples."""
    return catalog.where(F.col("company_name").isNotNull()).select("sno", "product_name", "company_name")


def held_out(entries: DataFrame) -> Column:
    """Entries whose serial number ends in 0 are held out for evaluation."""
    return F.col("sno").endswith("0")


def train_company_model(entries: DataFrame) -> dict[str, DataFrame]:
    """Word-company votes, and the most frequent company as the answer for items
    with no known word."""
    words = entries.select("company_name", F.explode(name_words(F.col("product_name"))).alias("word"))
    counts = words.groupBy("word", "company_name").agg(F.count(F.lit(1)).alias("n_wc"))
    n_entries = entries.select(F.count(F.lit(1))).scalar()
    per_word = F.sum("n_wc").over(Window.partitionBy("word"))
    votes = counts.select(
        "word",
        "company_name",
        (F.log(n_entries / per_word) * F.col("n_wc") / per_word).alias("vote"),
    )
    prior = (
        entries.groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "company_name")
        .limit(1)
        .select("company_name")
    )
    return {"votes": votes, "prior": prior}


def _best_company(tallies: DataFrame, key: str) -> DataFrame:
    """The company with the largest vote for each ``key``, the first by name among equals: ``key, vote, company_name``."""
    best = F.min(F.struct((-F.col("vote")).alias("less"), "company_name"))
    return tallies.groupBy(key).agg(best.alias("best")).select(
        key, (-F.col("best.less")).alias("vote"), F.col("best.company_name").alias("company_name"))


def known_words(votes: DataFrame, names: DataFrame) -> DataFrame:
    """Each ``name`` with its ``rare`` and ``common`` words that have votes, and the ``total`` of all votes it gets."""
    known = votes.groupBy("word").agg(
        F.sum("vote").alias("all_votes"), (F.count(F.lit(1)) > RARE_WORD_COMPANIES).alias("is_common"))
    words = names.select("name", F.explode_outer(name_words(F.col("name"))).alias("word")).join(known, "word", "left")
    return words.groupBy("name").agg(
        F.collect_set(F.when(~F.col("is_common"), F.col("word"))).alias("rare"),
        F.array_sort(F.collect_set(F.when(F.col("is_common"), F.col("word")))).alias("common"),
        F.sum("all_votes").alias("total"),
    )


def companies_of_rare_words(votes: DataFrame, names: DataFrame) -> DataFrame:
    """``name, company_name, vote`` for the companies that a rare word of the name votes for,
    with the votes of all its words. ``names`` as from :func:`known_words`."""
    pairs = names.select("name", "rare", "common", F.explode("rare").alias("word")).join(votes, "word").select(
        "name", "rare", "common", "company_name").distinct()
    words = pairs.select("name", "company_name", F.explode(F.concat("rare", "common")).alias("word"))
    return words.join(votes, ["word", "company_name"]).groupBy("name", "company_name").agg(F.sum("vote").alias("vote"))


def predict_companies(model: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """The company with the largest vote for each ``name`` row, and its share of all
    votes the name received (0 when none of its words is known)."""
    work_dir(names.sparkSession)  # checkpoints need their folder
    votes = model["votes"].checkpoint()
    split = known_words(votes, names).checkpoint()
    by_common = split.select("common").distinct().withColumn("word", F.explode("common")).join(votes, "word").groupBy(
        "common", "company_name").agg(F.sum("vote").alias("vote"))
    # If a rare word votes for this company too, its vote by all words is no smaller.
    of_common = split.join(_best_company(by_common, "common"), "common").select("name", "company_name", "vote")
    best = _best_company(companies_of_rare_words(votes, split).unionByName(of_common), "name")
    share = F.coalesce(F.least(F.try_divide(F.col("vote"), F.col("total")), F.lit(1.0)), F.lit(0.0))
    return split.select("name", "total").join(best, "name", "left").select(
        "name",
        F.coalesce(F.col("company_name"), model["prior"].scalar()).alias("predicted_company"),
        F.when(F.col("company_name").isNull(), F.lit(0.0)).otherwise(share).alias("score"),
    )


def first_token_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """The most frequent company among training entries with the same first word; null on
    a tie or an unseen word. ``test`` has ``sno`` and ``product_name``."""
    counts = train.groupBy(first_token(F.col("product_name")).alias("token"), "company_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("token")
    top = (
        counts.withColumn("top", F.max("n").over(w))
        .where(F.col("n") == F.col("top"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_top"), F.min("company_name").alias("company_name"))
        .where(F.col("n_top") == 1)
        .select("token", F.col("company_name").alias("baseline_company"))
    )
    return test.withColumn("token", first_token(F.col("product_name"))).join(top, "token", "left")


def company_model_accuracy(catalog: DataFrame) -> DataFrame:
    """Held-out accuracy of the company model beside the first-word baseline, one row."""
    entries = labelled_entries(catalog)
    train, test = entries.where(~held_out(entries)), entries.where(held_out(entries))
    model = train_company_model(train)
    names = test.select(F.col("product_name").alias("name")).distinct()
    predicted = predict_companies(model, names)
    scored = first_token_baseline(train, test).join(
        predicted, F.col("product_name") == F.col("name"), "left"
    )
    return scored.agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.avg((F.coalesce(F.col("predicted_company") == F.col("company_name"), F.lit(False))).cast("double")).alias(
            "model_accuracy"
        ),
        F.avg((F.coalesce(F.col("baseline_company") == F.col("company_name"), F.lit(False))).cast("double")).alias(
            "baseline_accuracy"
        ),
    )


def predicted_company_for_unmatched(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """A predicted company and its probability for each distinct unmatched item, from a
    model trained on the catalog entries that are not held out."""
    entries = labelled_entries(catalog)
    model = train_company_model(entries.where(~held_out(entries)))
    names = unmatched.select(F.col("item").alias("name")).distinct()
    return predict_companies(model, names).select(
        F.col("name").alias("item"), "predicted_company", "score"
    )


def _trend_fit(points: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares sums per group of (x, y) points, x being a month number."""
    x, y = F.col("x"), F.col("y")
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )


def _trend_at(next_x) -> tuple:
    """(forecast, method) columns from :func:`_trend_fit` sums, at month number ``next_x``:
    the fitted line with three or more months, else the mean; never below 0."""
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx"))
    slope = F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)
    intercept = (sy - slope * sx) / n
    use_trend = (n >= 3) & slope.isNotNull()
    forecast = F.greatest(F.when(use_trend, intercept + slope * next_x).otherwise(sy / n), F.lit(0.0))
    return F.round(forecast, 2), F.when(use_trend, "linear_trend").otherwise("mean")


def _month_number(month) -> F.Column:
    return (F.year(month) * 12 + F.month(month)).cast("double")


def _company_issues(values: DataFrame) -> DataFrame:
    return values.groupBy("company_name", "inventory_month").agg(F.sum("issue_value").cast("double").alias("y"))


def issue_forecast(values: DataFrame, history: int = 12) -> DataFrame:
    """Next month's issue value per company from a least-squares trend over its last
    ``history`` months; the mean when fewer than three months exist. Never below 0."""
    sums = _company_issues(values)
    w = Window.partitionBy("company_name").orderBy(F.col("inventory_month").desc())
    recent = (
        sums.withColumns({"rn": F.row_number().over(w), "last_month": F.first("inventory_month").over(w)})
        .where(F.col("rn") <= history)
        .withColumn("x", _month_number(F.col("inventory_month")))
    )
    fit = _trend_fit(recent, ["company_name", "last_month"])
    forecast, method = _trend_at(_month_number(F.add_months("last_month", 1)))
    return fit.select(
        "company_name",
        F.add_months("last_month", 1).alias("forecast_month"),
        forecast.alias("issue_value_forecast"),
        F.col("n").cast("int").alias("months_used"),
        method.alias("method"),
    )


def issue_forecast_backtest(values: DataFrame, history: int = 12) -> DataFrame:
    """How well the issue forecast would have done: for every company month with at
    least one earlier month, the forecast from the up to ``history`` calendar months
    before it, beside the actual issue value; summarised per company as the mean
    absolute error and the mean absolute percentage error (months with actual 0 left
    out of the percentage).

    Each month meets at most ``history`` earlier months of its own company, so the
    self-join grows with months, not with lines.
    """
    sums = _company_issues(values)
    target = sums.select("company_name", F.col("inventory_month").alias("target_month"), F.col("y").alias("actual"))
    earlier = sums.select("company_name", "inventory_month", "y")
    span = (F.col("inventory_month") < F.col("target_month")) & (
        F.col("inventory_month") >= F.add_months("target_month", -history)
    )
    points = target.join(earlier, "company_name").where(span).withColumn(
        "x", _month_number(F.col("inventory_month"))
    )
    fit = _trend_fit(points, ["company_name", "target_month", "actual"])
    forecast, _ = _trend_at(_month_number(F.col("target_month")))
    scored = fit.select("company_name", "target_month", "actual", forecast.alias("forecast"))
    error = F.abs(F.col("forecast") - F.col("actual"))
    return scored.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("months_tested"),
        F.avg(error).alias("mean_absolute_error"),
        (F.avg(F.when(F.col("actual") != 0, error / F.abs("actual"))) * 100).alias("mean_absolute_percent_error"),
    )
