"""Predict whether the next minute closes higher, by logistic regression on the day's bars so far.

All features are bounded and independent of the price scale, so one model covers every product and
is robust to erroneous prices.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.functions.clock import Day, parse_day, add_seconds
from tapeloom.market import PRODUCT_DAY_KEY
from tapeloom.operators.bars import with_minute_returns
from tapeloom.operators.front_month import build_front_month_minute_bars
from tapeloom.sinks.tables import write_table
from tapeloom.sources.tape import read_trades
from tapeloom.workspace import checkpoint, new_run_folder

LOOKBACK_BARS = 10
REGULARISATION = 0.01

# Partial sums are merged in nondeterministic order, which affects the low bits of the
# coefficients. Rounding to this many decimals makes the probabilities reproducible.
PROBABILITY_DECIMALS = 6


def next_bar_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: Day = "2024/10/07",
) -> DataFrame:
    """Train on the days before ``score_from`` and predict ``probability_up`` for the other bars.

    Writes the ``model``, scores with the saved copy, and writes a ``report`` comparing its log loss
    with a baseline that always predicts the training positive rate. If the training set does not
    contain both classes, no model is fitted and every probability is 0.5.
    """
    run_dir = new_run_folder(spark, out_dir)
    examples = checkpoint(
        build_direction_examples(
            build_front_month_minute_bars(read_trades(spark, data_dir))
        )
    )
    examples = examples.withColumn("features", array_to_vector(F.col("features")))
    is_training = F.col("file_day") < parse_day(score_from)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)

    positive_rate = train_df.agg(F.avg("went_up")).first()[0]
    if positive_rate in (None, 0, 1):
        positive_rate, probability = 0.5, F.lit(0.5)
    else:
        estimator = LogisticRegression(labelCol="went_up", regParam=REGULARISATION)
        estimator.fit(train_df).save(f"{run_dir}/model")
        test_df = LogisticRegressionModel.load(f"{run_dir}/model").transform(test_df)
        probability = _clip_probability(vector_to_array(F.col("probability"))[1])
    scored = test_df.select(
        *PRODUCT_DAY_KEY, "bar_end", "went_up", probability.alias("probability_up")
    )
    report = scored.agg(
        F.count("*").alias("examples"),
        _log_loss(F.col("probability_up")).alias("model_log_loss"),
        _log_loss(F.lit(positive_rate)).alias("baseline_log_loss"),
    )
    write_table(report, run_dir, "report")
    return scored


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Build ``features`` and the ``went_up`` label from front-month bars.

    Bars without a successor exactly one minute later are dropped. Only the label uses future data.
    """
    day_window = Window.partitionBy(*PRODUCT_DAY_KEY).orderBy("bar_end")
    lookback_window = day_window.rowsBetween(1 - LOOKBACK_BARS, Window.currentRow)
    bar_return = F.col("minute_return")
    close = F.col("close_price")
    high = F.col("high_price")
    low = F.col("low_price")
    features = {
        "last_direction": F.signum(bar_return),
        "last_strength": F.tanh(
            F.try_divide(bar_return, F.avg(F.abs(bar_return)).over(lookback_window))
        ),
        "earlier_direction": F.signum(F.lag(bar_return).over(day_window)),
        "body_direction": F.signum(close - F.col("open_price")),
        "place_in_range": F.try_divide((close - low) - (high - close), high - low),
        "share_unchanged": F.avg((bar_return == 0).cast("double")).over(
            lookback_window
        ),
        "thinness": 1 / F.col("trades"),
    }
    examples = bars.transform(with_minute_returns).select(
        *PRODUCT_DAY_KEY,
        "bar_end",
        (F.lead("bar_end").over(day_window) == add_seconds("bar_end", 60)).alias(
            "has_next"
        ),
        (F.lead(close).over(day_window) > close).cast("int").alias("went_up"),
        F.array(*map(F.zeroifnull, features.values())).alias("features"),
    )
    return examples.filter("has_next").drop("has_next")


def _clip_probability(probability: Column) -> Column:
    epsilon = 10**-PROBABILITY_DECIMALS
    clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    return F.round(clipped, PROBABILITY_DECIMALS)


def _log_loss(probability: Column) -> Column:
    return -F.avg(
        F.log(F.when(F.col("went_up") == 1, probability).otherwise(1 - probability))
    )
