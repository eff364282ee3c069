"""How likely a transaction is fraud, learned from labelled history."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.datetime import assemble_date, hour_of_day
from cardflow.schema import LABEL_FRAUD, LABEL_NON_FRAUD
from cardflow.session import job_folder

# Frauds' worth of average transactions added to each value's history, so that values seen in few transactions hardly count.
PULL_FRAUDS = 2
# Rows' worth of pull towards zero weights of the traits.
PULL_ROWS = 4
ITERATIONS = 30
# The part of rows to be scored; parts 0 and 1 are halves of the history.
LATER = 2

OUTPUT = ["user", "card", "transaction_date", "time", "merchant_name", "amount", "is_fraud"]


def _traits() -> dict[str, Column]:
    """What a transaction is judged by; those with the most distinct values come last, when joined rows are narrowest."""
    size = F.floor(F.log2(F.abs("amount") + 1) * 2)  # steps of about 40 %
    return {
        "f_state": F.col("merchant_state"),
        "f_mcc": F.col("mcc"),
        "f_chip": F.col("use_chip"),
        "f_hour": hour_of_day("time"),
        "f_amount": F.concat_ws(" ", F.signum("amount"), size),
        "f_chip_state": F.concat_ws(" ", "use_chip", "merchant_state"),
        "f_city": F.col("merchant_city"),
        "f_merchant": F.col("merchant_name"),
        "f_user": F.col("user"),
        "f_card": F.concat_ws(" ", "user", "card"),
    }


def _odds(rows: Column, frauds: Column, rate: float) -> Column:
    """How far a value's log odds of fraud lie above those of all transactions; 0 for a value without history."""
    others = PULL_FRAUDS / rate - PULL_FRAUDS
    return F.log((frauds + PULL_FRAUDS) / (rows - frauds + others)) - math.log(rate / (1 - rate))


def _histories(known: DataFrame, rate: float) -> dict[str, DataFrame]:
    """Per trait, the odds of each of its values (``value``, ``odds``).

    ``odds`` holds three numbers: for known rows of part 0, told by part 1; for
    those of part 1, told by part 0; and for later rows, told by all known rows.
    So no known row is judged by its own label.
    """
    values = known.unpivot(["part", "label"], list(_traits()), "trait", "value")
    counts = [f(F.when(F.col("part") == part, F.col("label"))) for part in (0, 1) for f in (F.count, F.sum)]
    names = ["rows_0", "frauds_0", "rows_1", "frauds_1"]
    seen = values.groupBy("trait", "value").agg(*[F.coalesce(c, F.lit(0)).alias(n) for c, n in zip(counts, names)])
    rows_0, frauds_0, rows_1, frauds_1 = map(F.col, names)
    odds = F.array(_odds(rows_1, frauds_1, rate), _odds(rows_0, frauds_0, rate), _odds(rows_0 + rows_1, frauds_0 + frauds_1, rate))
    # Stored, the size of each trait's history is known, and only large ones need a shuffle to be joined.
    path = job_folder(known.sparkSession, "fraud_history")
    seen.select("trait", "value", odds.alias("odds")).write.partitionBy("trait").parquet(path)
    reader = known.sparkSession.read.schema("value string, odds array<double>")
    return {trait: reader.parquet(f"{path}/trait={trait}") for trait in _traits()}


def _judged(rows: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with each trait's value replaced by its odds for the row's ``part``."""
    for trait, history in histories.items():
        rows = rows.join(history.select(F.col("value").alias(trait), F.col("odds").alias(f"{trait}_odds")), trait, "left")
    return rows.withColumns({trait: F.coalesce(F.col(f"{trait}_odds")[F.col("part")], F.lit(0.0)) for trait in histories})


def score_fraud_risk(typed: DataFrame, cut: dt.date) -> DataFrame:
    """Transactions dated ``cut`` or later with ``fraud_score`` from 0 to 1, higher meaning likelier fraud.

    Only earlier rows labelled exactly 'Yes' or 'No' are learned from: how often
    each value of each trait went with fraud, and how much each trait counts.
    Unseen users or merchants add nothing to a score. Rows without an existing
    date are left out. Without both labels in the history every score is 0.5.
    """
    dated = typed.withColumn("transaction_date", assemble_date("year", "month", "day"))
    # A missing value becomes a value of its own, which says something too.
    traits = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in _traits().items()]
    # Stored, since texts take longer to parse than to read again.
    path = job_folder(typed.sparkSession, "fraud_traits")
    dated.select(*OUTPUT, *traits).write.parquet(path)
    rows = typed.sparkSession.read.parquet(path)
    later = rows.where(F.col("transaction_date") >= F.lit(cut)).withColumn("part", F.lit(LATER))
    known = rows.where((F.col("transaction_date") < F.lit(cut)) & F.col("is_fraud").isin(LABEL_FRAUD, LABEL_NON_FRAUD))
    # Repeated rows fall into the same half of the history.
    half = F.pmod(F.xxhash64(*[c for c in OUTPUT if c != "is_fraud"]), F.lit(2)).cast("int")
    known = known.select(*_traits(), half.alias("part"), (F.col("is_fraud") == LABEL_FRAUD).cast("int").alias("label"))
    seen = known.agg(F.count("*").alias("rows"), F.sum("label").alias("frauds")).first()
    if not seen.frauds or seen.rows == seen.frauds:
        return later.select(*OUTPUT, F.lit(0.5).alias("fraud_score"))
    histories = _histories(known, seen.frauds / seen.rows)
    learned = VectorAssembler(inputCols=list(_traits()), outputCol="features").transform(_judged(known, histories))
    model = LogisticRegression(regParam=PULL_ROWS / seen.rows, maxIter=ITERATIONS, standardization=False).fit(learned.select("features", "label"))
    total = F.lit(model.intercept)
    for trait, weight in zip(_traits(), model.coefficients.toArray().tolist()):
        total += F.col(trait) * weight
    return _judged(later, histories).select(*OUTPUT, (1 / (1 + F.exp(-total))).alias("fraud_score"))
