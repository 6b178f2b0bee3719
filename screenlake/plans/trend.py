"""How recall statuses move from load run to load run, worked out in one pass over the feeds.

No run is computed from all its rows again.  Each patient gets the moments from which,
and up to which, they count under a status; the changes are added up by time, and a
run reads off the total at its own time.  Rows are reduced per patient before
anything is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlake.functions.rules import to_int
from screenlake.plans import risk_parts
from screenlake.plans.bronze import to_bronze
from screenlake.plans.loads import load_mode_dispatch
from screenlake.plans.reports import RECALL_STATUSES, recall_status
from screenlake.plans.silver import silver_risk_scores
from screenlake.sources.feeds import ARRIVED_AT, FULL_LOAD_PREFIX, LANDING_FILE, RISK_FACTORS, RISK_SCORES


def status_changes(factors: DataFrame, scores: DataFrame) -> DataFrame:
    """``at, recall_status, change``: by how much the patients under a status grow or shrink at a moment.

    ``factors`` has ``id, since`` and ``scores`` has ``id, since, recall_status``, where
    ``since`` is the moment from which a row is there.  A patient with factors and no
    scores is unknown until their first score arrives.
    """
    first = factors.where("id IS NOT NULL").groupBy("id").agg(F.min("since").alias("listed"))
    from_then = {s: F.min(F.when(F.col("recall_status") == s, F.col("since"))).alias(s) for s in RECALL_STATUSES}
    scored = scores.where("id IS NOT NULL").groupBy("id").agg(F.min("since").alias("scored"), *from_then.values())
    both = first.join(scored, "id", "left")
    change = lambda at, status, by: F.struct(at.alias("at"), F.lit(status).alias("recall_status"), F.lit(by).alias("change"))
    listed, scored_at = F.col("listed"), F.col("scored")
    unscored = scored_at.isNull() | (listed < scored_at)
    changes = [change(F.when(unscored, listed), "Unknown", 1), change(F.when(unscored, scored_at), "Unknown", -1)]
    changes += [change(F.when(F.col(s).isNotNull(), F.greatest(listed, F.col(s))), s, 1) for s in RECALL_STATUSES]
    moves = both.select(F.explode(F.array(*changes)).alias("move")).select("move.*").where("at IS NOT NULL")
    return moves.groupBy("at", "recall_status").agg(F.sum("change").alias("change"))


def recall_status_trend(requests: DataFrame, factor_rows: DataFrame, score_rows: DataFrame) -> DataFrame:
    """Patients under each recall status after every requested run; three rows per run.

    A full run leaves the full-load files alone in bronze; an incremental run adds every
    increment that has arrived by then.
    """
    runs = load_mode_dispatch(requests)
    first_full = runs.where("mode = 'full'").agg(F.min("requested_at")).first()[0] or dt.datetime.max
    initial = F.col(LANDING_FILE).startswith(FULL_LOAD_PREFIX)
    since = F.when(initial, F.lit(first_full).cast("timestamp_ntz")).otherwise(F.col(ARRIVED_AT)).alias("since")
    factors = factor_rows.select(to_int(RISK_FACTORS.key).alias("id"), since, initial.alias("initial"))
    bronze = to_bronze(score_rows, RISK_SCORES, [since, initial.alias("initial")])
    scores = silver_risk_scores(bronze, keep=["since", "initial"]).withColumn("recall_status", recall_status())
    of_full = risk_parts.recall_counts(factors.where("initial"), scores.where("initial")).withColumnRenamed("patient_count", "initially")
    asked = runs.select("run_id", "requested_at", "mode", F.explode(F.lit(RECALL_STATUSES)).alias("recall_status"))
    moments = status_changes(factors, scores).unionByName(asked.withColumn("at", F.col("requested_at")), allowMissingColumns=True)
    until_then = Window.partitionBy("recall_status").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moments.withColumn("total", F.sum("change").over(until_then)).where("run_id IS NOT NULL").join(of_full, "recall_status", "left")
    count = F.when(F.col("mode") == "full", F.col("initially")).otherwise(F.col("total"))
    return totals.select("run_id", "requested_at", "recall_status", F.coalesce(count, F.lit(0)).cast("long").alias("patient_count"))
