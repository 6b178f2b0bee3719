"""Matched controls: pair patients who have a cancer with similar patients who don't.

Patients are alike within a cell: same age group, gender and combination of the fifteen
factors.  The pairing is first worked out between cells, from their sizes alone, so
one age group and gender never takes more than 2 ** 15 cells however many patients
there are.  Only then are the places of each cell filled with patients.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.functions.rules import DEFAULT_AS_OF, age_band, age_years, parse_birth_date, sum_columns
from screenlake.operators.joins import shuffled
from screenlake.operators.numbering import number_within
from screenlake.sources.feeds import FACTORS

STRATUM = ["age_group", "sex"]
CELL = [*STRATUM, "factors"]
#: Pairs that one row of the plan is unfolded into at a time.
_BLOCK = 10_000


def patients_in_cells(latest_details: DataFrame, latest_demographics: DataFrame, factors: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``patient_id, age_group, sex, factors`` of patients with details and risk factors.

    ``factors`` has one bit for each factor that any of the patient's rows flags; an
    unknown sex is an empty text, so that it equals itself in joins.
    """
    flags = sum_columns([F.shiftleft(F.col(f), i) for i, f in enumerate(FACTORS)])
    flagged = factors.where("id IS NOT NULL").groupBy(F.col("id").alias("patient_id")).agg(F.bit_or(flags).alias("factors"))
    details = latest_details.select("patient_id", age_band(age_years(parse_birth_date("date_of_birth"), as_of)).alias("age_group"))
    sex = latest_demographics.select("patient_id", F.upper(F.substring(F.trim("gender"), 1, 1)).alias("sex"))
    joined = details.join(shuffled(flagged), "patient_id").join(shuffled(sex), "patient_id", "left")
    return joined.select("patient_id", "age_group", F.coalesce("sex", F.lit("")).alias("sex"), "factors")


def pair_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """How many cases of which cell go with controls of which cell, in one study and stratum.

    Differences are tried from none to all factors.  For one set of differing factors each
    cell of cases has exactly one cell of controls, so all cells take what they can at once.
    What a step leaves over cannot be paired by it any more, so no case and control
    that both do worse are closer to each other.
    """
    size = 1 << len(FACTORS)
    cases, controls = np.zeros(size, np.int64), np.zeros(size, np.int64)
    cases[cells["factors"]], controls[cells["factors"]] = cells["cases"], cells["controls"]
    cases_used, controls_used = np.zeros(size, np.int64), np.zeros(size, np.int64)
    waiting, free, plan = np.flatnonzero(cases), int(controls.sum()), []
    for differing in sorted(range(size), key=int.bit_count):
        if not len(waiting) or not free:
            break
        pairs = np.minimum(cases[waiting], controls[waiting ^ differing])
        if not pairs.any():
            continue
        a, pairs = waiting[pairs > 0], pairs[pairs > 0]
        b = a ^ differing
        plan.append(np.stack([a, b, cases_used[a], controls_used[b], pairs], axis=1))
        for left, used, cell in ((cases, cases_used, a), (controls, controls_used, b)):
            left[cell] -= pairs
            used[cell] += pairs
        waiting, free = waiting[cases[waiting] > 0], free - int(pairs.sum())
    found = pd.DataFrame(np.concatenate(plan) if plan else np.zeros((0, 5), np.int64), columns=["case_factors", "control_factors", "case_from", "control_from", "pairs"])
    for i, key in enumerate(["cancer_type", *STRATUM]):
        found.insert(i, key, cells[key].iloc[0])
    return found


def plan_pairs(patients: DataFrame, cases: DataFrame) -> DataFrame:
    """The pairing between cells for every study; ``cases`` has a row per type and case."""
    per_cell = cases.groupBy("cancer_type", *CELL).agg(F.count(F.lit(1)).alias("cases"))
    strata = per_cell.select("cancer_type", *STRATUM).distinct()
    everyone = patients.groupBy(*CELL).agg(F.count(F.lit(1)).alias("patients"))
    cells = strata.join(everyone, STRATUM).join(per_cell, ["cancer_type", *CELL], "left").na.fill(0, ["cases"])
    sized = cells.select("cancer_type", *CELL, "cases", (F.col("patients") - F.col("cases")).alias("controls"))
    schema = "cancer_type string, age_group string, sex string, case_factors int, control_factors int, case_from long, control_from long, pairs long"
    return sized.groupBy("cancer_type", *STRATUM).applyInPandas(pair_cells, schema)


def chosen_controls(patients: DataFrame, cases: DataFrame, plan: DataFrame) -> DataFrame:
    """As many numbered controls of each study and cell as the plan asks for.

    Among the first (controls + cases) patients of a cell there are always enough who are
    no cases, so a study never looks at all patients.
    """
    cell = ["cancer_type", *CELL]
    asked = plan.groupBy("cancer_type", *STRATUM, F.col("control_factors").alias("factors")).agg(F.sum("pairs").alias("asked"))
    own_cases = cases.groupBy(*cell).agg(F.count(F.lit(1)).alias("cases"))
    limits = asked.join(own_cases, cell, "left").select(*cell, "asked", (F.col("asked") + F.coalesce("cases", F.lit(0))).alias("first"))
    possible = number_within(patients, CELL, "patient_id").join(limits, CELL).where("number < first").drop("number", "first")
    others = possible.join(shuffled(cases.select("cancer_type", "patient_id")), ["cancer_type", "patient_id"], "left_anti")
    return number_within(others, cell, "patient_id").where("number < asked").select(*cell, "patient_id", "number")


def matched_controls(patients: DataFrame, cases: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per cancer type and case, with its control and the number of factors in which they differ.

    ``cases`` is ``patients`` with a ``cancer_type``; ``plan`` comes from :func:`plan_pairs`.  A control
    serves one case of a study.  Cases that nobody is left for have NULL.
    """
    blocks = plan.withColumn("block", F.explode(F.expr(f"sequence(0, (pairs - 1) div {_BLOCK})"))).repartition("cancer_type", *STRATUM, "case_factors", "control_factors", "block")
    places = blocks.withColumn("i", F.explode(F.expr(f"sequence(block * {_BLOCK}, least(pairs, (block + 1) * {_BLOCK}) - 1)")))
    study = ["cancer_type", *STRATUM]
    pairs = places.select(*study, "case_factors", "control_factors", (F.col("case_from") + F.col("i")).alias("case_number"), (F.col("control_from") + F.col("i")).alias("control_number"))
    controls = chosen_controls(patients, cases, plan).select(*study, F.col("factors").alias("control_factors"), F.col("number").alias("control_number"), F.col("patient_id").alias("control_id"))
    filled = pairs.join(shuffled(controls), [*study, "control_factors", "control_number"])
    numbered = number_within(cases, ["cancer_type", *CELL], "patient_id", "case_number").withColumnRenamed("factors", "case_factors")
    joined = numbered.join(shuffled(filled), [*study, "case_factors", "case_number"], "left")
    return joined.select(
        "cancer_type",
        F.col("patient_id").alias("case_id"),
        "control_id",
        "age_group",
        F.nullif("sex", F.lit("")).alias("gender"),
        F.bit_count(F.col("case_factors").bitwiseXOR(F.col("control_factors"))).cast("int").alias("differing_factors"),
    )


def cases_of(patients: DataFrame, detections: DataFrame) -> DataFrame:
    """The patients with a detection of each cancer type, once per type."""
    kind = F.lower(F.trim("cancer_type"))
    return detections.select("patient_id", kind.alias("cancer_type")).where("cancer_type != ''").distinct().join(shuffled(patients), "patient_id")
