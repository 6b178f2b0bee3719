"""Reference SQL for DuckDB: an independent statement of what each job returns.

Each constant is one SELECT over the feed tables, registered as views under
their own names (``patient_details``, ``load_requests``, ...).  The tests run
it in DuckDB and compare the rows with the Spark job.  Shared fragments
spell out the typing rules once: integer text, decimal text, dates, bands
and tiers, written for DuckDB's functions and rounding.
"""

from __future__ import annotations


def _int(x: str) -> str:
    """Integer text (sign, digits, optional fraction truncated) as INTEGER, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract(trim({x}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER)"


def _num(x: str) -> str:
    """Finite decimal text as DOUBLE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST(trim({x}) AS DOUBLE)) THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
    )


def _round(x: str, to: str = "DOUBLE") -> str:
    """Half-up rounding to 2 places of a double's shortest decimal text."""
    return f"CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS {to})"


def _dob(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(TRY_STRPTIME({x}, '%d/%m/%Y') AS DATE) END)"


def _iso_date(x: str) -> str:
    """The SQL cast of text to DATE: yyyy[-M[-d[(T| )...]]], trimmed."""
    pat = "'^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2})([T ].*)?)?)?$'"
    t = f"trim({x})"
    y = f"regexp_extract({t}, {pat}, 1)"
    m = f"COALESCE(NULLIF(regexp_extract({t}, {pat}, 3), ''), '1')"
    d = f"COALESCE(NULLIF(regexp_extract({t}, {pat}, 5), ''), '1')"
    return (
        f"(CASE WHEN regexp_matches({t}, {pat}) THEN TRY_CAST("
        f"{y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END)"
    )


def _suburb(x: str) -> str:
    return f"(CASE WHEN len(string_split({x}, ', ')) >= 2 THEN string_split({x}, ', ')[-2] END)"


def _phone(x: str) -> str:
    return f"(CASE WHEN length(regexp_replace({x}, '[^0-9]', '', 'g')) >= 8 THEN {x} END)"


def _age(dob: str) -> str:
    return f"CAST(trunc(date_diff('day', {dob}, DATE '2025-06-01') / 365.0) AS INTEGER)"


def _age_band(age: str) -> str:
    return (
        f"(CASE WHEN {age} < 20 THEN '<20' WHEN {age} < 40 THEN '20–40' WHEN {age} < 60 THEN '40–60' "
        f"WHEN {age} < 80 THEN '60–80' ELSE '80+' END)"
    )


def _income_band(x: str) -> str:
    i = _int(x)
    return (
        f"(CASE WHEN {i} < 30000 THEN 'Low' WHEN {i} < 70000 THEN 'Middle' "
        f"WHEN {i} < 120000 THEN 'Upper-Middle' ELSE 'High' END)"
    )


def _insurance(x: str) -> str:
    return f"(CASE WHEN {x} = 'Private' THEN 'Private' WHEN {x} = 'Public' THEN 'Government' ELSE 'Uninsured' END)"


def _flag(x: str) -> str:
    return f"(CASE WHEN lower(trim({x})) IN ('t', 'true', 'y', 'yes', '1') THEN 1 ELSE 0 END)"


def _detection_type(x: str) -> str:
    return (
        f"(CASE WHEN {x} LIKE '%screen%' THEN 'Proactive' WHEN {x} LIKE '%routine%' THEN 'Proactive' "
        f"WHEN {x} LIKE '%symptom%' THEN 'Reactive' ELSE 'Other' END)"
    )


def _stage(x: str) -> str:
    return f"(CASE {x} WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IV' THEN 4 END)"


FACTORS = [
    "smoking", "alcohol_consumption", "family_history", "poor_diet", "obesity", "sedentary_lifestyle",
    "exposure_to_carcinogens", "chronic_inflammation", "hpv_infection", "sun_exposure", "air_pollution",
    "radiation_exposure", "chemical_exposure", "immunosuppression", "night_shift_work",
]
SCORES = [f"{f}_score" for f in FACTORS]
CANCERS = [
    "lung_cancer", "breast_cancer", "colon_cancer", "skin_cancer", "cervical_cancer",
    "prostate_cancer", "leukemia", "pancreatic_cancer",
]

# ----------------------------------------------------------------- silver CTEs

SILVER_DETAILS_CTE = f"""silver_details AS (
  SELECT {_int('id')} AS Patient_ID, title, first_name, surname, address,
         {_suburb('address')} AS Suburb, {_dob('date_of_birth')} AS DOB,
         mobile AS Mobile_Phone, {_phone('home_phone')} AS Home_Phone, {_phone('work_phone')} AS Work_Phone,
         {_age(_dob('date_of_birth'))} AS Age,
         {_age_band(_age(_dob('date_of_birth')))} AS Age_Group
  FROM patient_details WHERE id IS NOT NULL
)"""

SILVER_DEMOGRAPHICS_CTE = f"""silver_demographics AS (
  SELECT {_int('id')} AS Patient_ID, gender, marital_status, employment_status, education_level, ethnicity,
         CASE WHEN primary_language = 'Other' THEN 'English' ELSE primary_language END AS primary_language,
         annual_income_aud AS income, {_income_band('annual_income_aud')} AS income_group,
         {_insurance('insurance_type')} AS insurance
  FROM patient_demographics WHERE id IS NOT NULL
)"""

SILVER_RISK_FACTORS_CTE = (
    "silver_risk_factors AS (\n  SELECT "
    + _int("id") + " AS id, age AS Age, gender, "
    + ", ".join(f"{_flag(f)} AS {f}" for f in FACTORS)
    + ", " + " + ".join(_flag(f) for f in FACTORS) + " AS risk_factor_count\n"
    + "  FROM patient_cancer_risk WHERE id IS NOT NULL\n)"
)

SILVER_DETECTIONS_CTE = f"""silver_detections AS (
  SELECT {_int('patient_id')} AS patient_id, {_iso_date('detection_date')} AS detection_date,
         detection_method, cancer_type, cancer_probability, stage_at_detection,
         {_stage('stage_at_detection')} AS stage_int, {_detection_type('detection_method')} AS detection_type
  FROM patient_cancer_detection WHERE patient_id IS NOT NULL
)"""

_SCALED = ", ".join(f"{_num(c)} * 10.0 AS {c}" for c in CANCERS)
_GREATEST = "greatest(" + ", ".join(CANCERS) + ")"
_TIER_P = "greatest(" + ", ".join(f"{c} * 100.0" for c in CANCERS) + ")"
SILVER_RISK_SCORES_CTE = (
    "bronze_scores AS (SELECT id, age, gender, " + ", ".join(SCORES) + ", total_risk_score, " + _SCALED
    + " FROM patient_risk_scores WHERE id IS NOT NULL),\n"
    + "silver_risk_scores AS (\n  SELECT " + _int("id") + " AS id, " + _int("age") + " AS age, gender, "
    + ", ".join(f"{_int(s)} AS {s}" for s in SCORES) + ", " + _int("total_risk_score") + " AS total_risk_score, "
    + ", ".join(f"{_round(f'CAST(CAST({c} AS FLOAT) AS DOUBLE)', 'FLOAT')} AS {c}" for c in CANCERS) + ", "
    + _round("(" + " + ".join(CANCERS) + ") / 8.0") + " AS avg_cancer_probability, "
    + _round(_GREATEST) + " AS max_cancer_probability, "
    + f"(CASE WHEN {_TIER_P} < 15 THEN 'Low' WHEN {_TIER_P} BETWEEN 15 AND 39 THEN 'Moderate' "
    + f"WHEN {_TIER_P} BETWEEN 40 AND 59 THEN 'High' ELSE 'Critical' END) AS cancer_risk_group, "
    + f"(CASE WHEN {_int('total_risk_score')} < 20 THEN 'Low' WHEN {_int('total_risk_score')} BETWEEN 20 AND 49 THEN 'Moderate' "
    + f"WHEN {_int('total_risk_score')} BETWEEN 50 AND 74 THEN 'High' ELSE 'Critical' END) AS risk_group\n"
    + "  FROM bronze_scores\n)"
)

GOLD_RISK_PROFILE_CTE = (
    "gold_risk_profile AS (\n  SELECT f.id AS patient_id, f.risk_factor_count, "
    + ", ".join(f"s.{c}" for c in CANCERS)
    + ", s.total_risk_score, s.max_cancer_probability, s.cancer_risk_group, s.risk_group AS score_based_risk_group\n"
    + "  FROM silver_risk_factors f LEFT JOIN silver_risk_scores s ON f.id = s.id\n)"
)

_RECALL = (
    "(CASE WHEN COALESCE(max_cancer_probability >= 0.40, false) OR COALESCE(total_risk_score >= 50, false) "
    "THEN 'Urgent' WHEN max_cancer_probability IS NULL OR total_risk_score IS NULL THEN 'Unknown' ELSE 'Routine' END)"
)

RECALL_STATUS_CTE = f"""recall_status_by_patient AS (
  SELECT patient_id,
         CASE min(CASE {_RECALL} WHEN 'Urgent' THEN 0 WHEN 'Unknown' THEN 1 ELSE 2 END)
              WHEN 0 THEN 'Urgent' WHEN 1 THEN 'Unknown' ELSE 'Routine' END AS recall_status,
         CAST(max(max_cancer_probability) AS DOUBLE) AS max_cancer_probability,
         max(total_risk_score) AS total_risk_score
  FROM gold_risk_profile WHERE patient_id IS NOT NULL GROUP BY patient_id
)"""


def _latest(feed: str, key: str, payload: list[str]) -> str:
    order = ", ".join(["arrived_at DESC", "landing_file DESC"] + [f"{c} DESC NULLS LAST" for c in payload])
    cols = ", ".join(payload)
    return f"""SELECT patient_id, {cols}, landing_file, arrived_at FROM (
  SELECT {_int(key)} AS patient_id, {cols}, landing_file, arrived_at,
         row_number() OVER (PARTITION BY {_int(key)} ORDER BY {order}) AS rn
  FROM {feed}) WHERE patient_id IS NOT NULL AND rn = 1"""


DETAIL_PAYLOAD = ["first_name", "surname", "title", "date_of_birth", "address", "mobile", "home_phone", "work_phone"]
DEMOGRAPHIC_PAYLOAD = [
    "gender", "marital_status", "employment_status", "education_level", "ethnicity",
    "annual_income_aud", "insurance_type", "primary_language",
]

# ------------------------------------------------------------------- queries

SILVER_DETAILS_SQL = f"""WITH {SILVER_DETAILS_CTE}
SELECT Patient_ID, {{'Title': title, 'First_Name': first_name, 'Surname': surname}} AS Patient_Name,
       {{'Address': address, 'Suburb': Suburb}} AS Patient_Address, DOB, Mobile_Phone, Home_Phone, Work_Phone,
       Age, Age_Group, DATE '2025-06-01' AS dataset_snapshot_date, 'Prod' AS Current_Environment
FROM silver_details"""

SILVER_DEMOGRAPHICS_SQL = f"""WITH {SILVER_DEMOGRAPHICS_CTE}
SELECT Patient_ID, gender, marital_status, employment_status, education_level, ethnicity, primary_language,
       {{'income': income, 'income_group': income_group, 'insurance': insurance}} AS income_profile,
       {{'education': education_level, 'employment': employment_status, 'income': income, 'income_group': income_group}} AS socioeconomic_info,
       DATE '2025-06-01' AS dataset_snapshot_date, 'Prod' AS Current_Environment
FROM silver_demographics"""

SILVER_DETECTIONS_SQL = f"""WITH {SILVER_DETECTIONS_CTE}
SELECT patient_id, detection_date, detection_method, cancer_type, cancer_probability,
       {{'stage_at_detection': stage_at_detection, 'stage_int': stage_int, 'detection_type': detection_type}} AS detection_details,
       DATE '2025-06-01' AS dataset_snapshot_date, 'Prod' AS Current_Environment
FROM silver_detections"""

SILVER_RISK_SCORES_SQL = (
    f"WITH {SILVER_RISK_SCORES_CTE}\nSELECT *, DATE '2025-06-01' AS dataset_snapshot_date, "
    "'Prod' AS current_environment FROM silver_risk_scores"
)

GOLD_AGE_GROUP_DETECTION_RATE_SQL = f"""WITH {SILVER_DETAILS_CTE}, {SILVER_RISK_FACTORS_CTE}, {SILVER_DETECTIONS_CTE}
SELECT c.Age_Group AS age_group, count(d.patient_id) AS detected_patients, count(r.id) AS total_patients,
       {_round('100.0 * count(d.patient_id) / count(r.id)')} AS detection_rate_percent
FROM silver_details c JOIN silver_risk_factors r ON c.Patient_ID = r.id
LEFT JOIN silver_detections d ON c.Patient_ID = d.patient_id
GROUP BY c.Age_Group"""

GOLD_RISK_VS_DETECTION_SQL = f"""WITH {SILVER_RISK_FACTORS_CTE}, {SILVER_DETECTIONS_CTE}
SELECT r.risk_factor_count AS risk_factor_count,
       {_round(f"CAST(sum(CAST({_num('d.cancer_probability')} AS DECIMAL(38,10))) / count({_num('d.cancer_probability')}) AS DOUBLE)")} AS avg_detection_probability,
       count(*) AS patient_count
FROM silver_risk_factors r JOIN silver_detections d ON r.id = d.patient_id
GROUP BY r.risk_factor_count ORDER BY r.risk_factor_count"""

_PROFILE = f"""{SILVER_DETAILS_CTE}, {SILVER_DEMOGRAPHICS_CTE},
profile AS (
  SELECT d.Patient_ID, d.Suburb, g.insurance, g.income_group, g.Patient_ID AS matched
  FROM silver_details d LEFT JOIN silver_demographics g ON d.Patient_ID = g.Patient_ID
)"""

GOLD_SUBURB_SUMMARY_SQL = f"""WITH {_PROFILE}
SELECT Suburb, count(Patient_ID) AS Total_Patients, DATE '2025-06-01' AS dataset_snapshot_date,
       'Prod' AS current_environment
FROM profile WHERE Suburb IS NOT NULL GROUP BY Suburb"""

GOLD_INSURANCE_INCOME_SUMMARY_SQL = f"""WITH {_PROFILE}
SELECT insurance, income_group, count(DISTINCT Patient_ID) AS patient_count,
       DATE '2025-06-01' AS dataset_snapshot_date, 'Prod' AS current_environment
FROM profile GROUP BY insurance, income_group"""

_RISK = f"{SILVER_RISK_FACTORS_CTE}, {SILVER_RISK_SCORES_CTE}, {GOLD_RISK_PROFILE_CTE}"

RECALL_COUNTS_SQL = f"""WITH {_RISK}
SELECT {_RECALL} AS recall_status, count(DISTINCT patient_id) AS patient_count
FROM gold_risk_profile GROUP BY 1"""

RECALL_STATUS_BY_PATIENT_SQL = f"""WITH {_RISK}, {RECALL_STATUS_CTE}
SELECT * FROM recall_status_by_patient"""

RISK_SEGMENTATION_SQL = f"""WITH {_RISK}
SELECT cancer_risk_group, score_based_risk_group, count(DISTINCT patient_id) AS patient_count
FROM gold_risk_profile GROUP BY cancer_risk_group, score_based_risk_group"""

CANCER_LIKELIHOOD_DISTRIBUTION_SQL = f"""WITH {_RISK}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS cancer, count({c}) AS value_count, avg(CAST({c} AS DOUBLE)) AS mean_likelihood, "
    f"min(CAST({c} AS DOUBLE)) AS min_likelihood, max(CAST({c} AS DOUBLE)) AS max_likelihood FROM gold_risk_profile"
    for c in CANCERS
)

DETECTION_MIX_BY_TYPE_SQL = f"""WITH {SILVER_DETECTIONS_CTE}
SELECT cancer_type, detection_type, count(*) AS detection_rows, count(DISTINCT patient_id) AS distinct_patients
FROM silver_detections GROUP BY cancer_type, detection_type"""

STAGE_BY_DETECTION_TYPE_SQL = f"""WITH {SILVER_DETECTIONS_CTE}
SELECT detection_type, count(*) AS detections, count(stage_int) AS staged, avg(stage_int) AS mean_stage,
       CASE WHEN count(stage_int) > 0 THEN {_round('100.0 * count(*) FILTER (WHERE stage_int IN (1, 2)) / count(stage_int)')} END AS early_percent
FROM silver_detections GROUP BY detection_type"""

DETECTION_STAGE_TREND_SQL = f"""WITH {SILVER_DETECTIONS_CTE}
SELECT CAST(date_trunc('month', detection_date) AS DATE) AS detection_month, stage_int, count(*) AS detection_count
FROM silver_detections GROUP BY 1, 2"""

FIRST_DETECTION_PER_PATIENT_SQL = f"""WITH {SILVER_DETECTIONS_CTE},
firsts AS (
  SELECT patient_id, detection_date, cancer_type, stage_int,
         row_number() OVER (PARTITION BY patient_id ORDER BY detection_date ASC NULLS LAST,
                            cancer_type ASC NULLS LAST, stage_int ASC NULLS LAST) AS rn
  FROM silver_detections WHERE patient_id IS NOT NULL
)
SELECT s.patient_id, s.detection_rows, f.detection_date AS first_detection_date,
       CASE WHEN f.detection_date IS NOT NULL THEN f.cancer_type END AS first_cancer_type,
       CASE WHEN f.detection_date IS NOT NULL THEN f.stage_int END AS first_stage_int
FROM (SELECT patient_id, count(*) AS detection_rows FROM silver_detections WHERE patient_id IS NOT NULL GROUP BY patient_id) s
JOIN firsts f ON f.patient_id = s.patient_id AND f.rn = 1"""

TOP_DETECTION_PATIENTS_SQL = f"""WITH {SILVER_DETECTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY detection_rows DESC, patient_id ASC) AS INTEGER) AS rank, patient_id, detection_rows
FROM (SELECT patient_id, count(*) AS detection_rows FROM silver_detections WHERE patient_id IS NOT NULL GROUP BY patient_id)
ORDER BY detection_rows DESC, patient_id ASC LIMIT 10"""

ORPHAN_DETECTIONS_SQL = f"""WITH {SILVER_DETECTIONS_CTE}, {SILVER_DETAILS_CTE}
SELECT patient_id, count(*) AS detection_rows, min(detection_date) AS first_detection_date,
       max(detection_date) AS last_detection_date
FROM silver_detections
WHERE patient_id IS NOT NULL
  AND patient_id NOT IN (SELECT Patient_ID FROM silver_details WHERE Patient_ID IS NOT NULL)
GROUP BY patient_id"""

DETECTION_REPORTING_LAG_SQL = f"""WITH lags AS (
  SELECT cancer_type, date_diff('day', {_iso_date('detection_date')}, CAST(arrived_at AS DATE)) AS lag_days
  FROM patient_cancer_detection WHERE {_iso_date('detection_date')} IS NOT NULL
)
SELECT cancer_type, count(*) AS dated_rows, avg(lag_days) AS mean_lag_days, CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 30) AS late_rows
FROM lags GROUP BY cancer_type"""

AGE_BAND_RISK_MATRIX_SQL = f"""WITH {SILVER_DETAILS_CTE}, {SILVER_RISK_SCORES_CTE}
SELECT d.Age_Group, s.cancer_risk_group, count(DISTINCT d.Patient_ID) AS patient_count
FROM silver_details d JOIN silver_risk_scores s ON d.Patient_ID = s.id
GROUP BY d.Age_Group, s.cancer_risk_group"""

DEMOGRAPHICS_SUMMARY_SQL = f"""WITH {SILVER_DETAILS_CTE}, {SILVER_DEMOGRAPHICS_CTE}
SELECT d.Suburb, g.income_group, g.primary_language, count(DISTINCT d.Patient_ID) AS patient_count
FROM silver_details d LEFT JOIN silver_demographics g ON d.Patient_ID = g.Patient_ID
GROUP BY d.Suburb, g.income_group, g.primary_language"""

SUBURB_DETECTION_RATE_SQL = f"""WITH {SILVER_DETAILS_CTE}, {SILVER_DETECTIONS_CTE},
residents AS (SELECT DISTINCT Suburb, Patient_ID FROM silver_details WHERE Suburb IS NOT NULL AND Patient_ID IS NOT NULL),
hits AS (SELECT DISTINCT patient_id FROM silver_detections WHERE patient_id IS NOT NULL)
SELECT r.Suburb, count(*) AS patients, count(h.patient_id) AS detected_patients,
       {_round('100.0 * count(h.patient_id) / count(*)')} AS detection_rate_percent
FROM residents r LEFT JOIN hits h ON r.Patient_ID = h.patient_id GROUP BY r.Suburb"""

RISK_FACTOR_PREVALENCE_SQL = f"""WITH {SILVER_RISK_FACTORS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS factor, CAST(COALESCE(sum({f}), 0) AS BIGINT) AS flagged_rows, count(*) AS total_rows, "
    f"CASE WHEN count(*) > 0 THEN {_round(f'100.0 * COALESCE(sum({f}), 0) / count(*)')} END AS prevalence_percent "
    f"FROM silver_risk_factors"
    for f in FACTORS
)

LATEST_PATIENT_DETAILS_SQL = _latest("patient_details", "id", DETAIL_PAYLOAD)
LATEST_DEMOGRAPHICS_SQL = _latest("patient_demographics", "id", DEMOGRAPHIC_PAYLOAD)

DISTINCT_DETECTION_EVENTS_SQL = f"""SELECT {_int('patient_id')} AS patient_id, detection_date, detection_method,
       stage_at_detection, cancer_type, cancer_probability, count(*) AS copies,
       min(arrived_at) AS first_arrived_at,
       min(landing_file) FILTER (WHERE arrived_at = first_at) AS first_landing_file
FROM (SELECT *, min(arrived_at) OVER (PARTITION BY {_int('patient_id')}, detection_date, detection_method,
             stage_at_detection, cancer_type, cancer_probability) AS first_at FROM patient_cancer_detection)
WHERE {_int('patient_id')} IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6"""

UPSERT_DEMOGRAPHICS_SQL = f"""WITH keyed AS (
  SELECT {_int('id')} AS patient_id, {', '.join(DEMOGRAPHIC_PAYLOAD)}, landing_file, arrived_at,
         NOT starts_with(landing_file, 'prime_') AS is_increment
  FROM patient_demographics WHERE {_int('id')} IS NOT NULL
),
ranked AS (
  SELECT *, max(struct_pack(i := is_increment, a := arrived_at, f := landing_file)) OVER (PARTITION BY patient_id) AS last_file
  FROM keyed
)
SELECT DISTINCT patient_id, {', '.join(DEMOGRAPHIC_PAYLOAD)}, landing_file, arrived_at
FROM ranked WHERE struct_pack(i := is_increment, a := arrived_at, f := landing_file) = last_file"""

_FEEDS = [
    ("patient_details", "id"),
    ("patient_demographics", "id"),
    ("patient_cancer_risk", "id"),
    ("patient_cancer_detection", "patient_id"),
    ("patient_risk_scores", "id"),
]

QUARANTINE_INVALID_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, landing_file, count(*) FILTER (WHERE {_int(key)} IS NULL) AS quarantined_rows, "
    f"count(*) FILTER (WHERE {_int(key)} IS NOT NULL) AS clean_rows FROM {feed} GROUP BY landing_file"
    for feed, key in _FEEDS
)

LANDING_FILE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, landing_file, min(arrived_at) AS arrived_at, count(*) AS row_count, "
    f"count(DISTINCT {_int(key)}) AS distinct_patients, count(*) FILTER (WHERE {_int(key)} IS NULL) AS bad_key_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed} x WHERE x.landing_file = t.landing_file)) AS repeated_rows "
    f"FROM {feed} t GROUP BY landing_file"
    for feed, key in _FEEDS
)


def _rules(feed: str, key: str) -> list[tuple[str, str]]:
    rules = [
        ("key_present", f"{key} IS NOT NULL AND length(trim({key})) > 0"),
        ("key_integer", f"{_int(key)} IS NOT NULL"),
    ]
    if feed == "patient_details":
        rules += [("birth_date_valid", f"{_dob('date_of_birth')} IS NOT NULL"),
                  ("suburb_present", f"{_suburb('address')} IS NOT NULL")]
    elif feed == "patient_demographics":
        rules += [("income_integer", f"{_int('annual_income_aud')} IS NOT NULL")]
    elif feed == "patient_cancer_risk":
        readable = " AND ".join(
            f"lower(trim({f})) IN ('t','true','y','yes','1','f','false','n','no','0')" for f in FACTORS
        )
        rules += [("flags_readable", readable)]
    elif feed == "patient_cancer_detection":
        rules += [("date_valid", f"{_iso_date('detection_date')} IS NOT NULL"),
                  ("probability_in_range", f"{_num('cancer_probability')} BETWEEN 0 AND 1")]
    else:
        rules += [("likelihoods_present", " AND ".join(f"{_num(c)} IS NOT NULL" for c in CANCERS)),
                  ("total_integer", f"{_int('total_risk_score')} IS NOT NULL")]
    return rules


QUALITY_EXPECTATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{name}' AS rule, count(*) FILTER (WHERE COALESCE({expr}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT COALESCE({expr}, false)) AS failed FROM {feed}"
    for feed, key in _FEEDS
    for name, expr in _rules(feed, key)
)

_LATEST_DEMO = f"latest_demographics AS ({LATEST_DEMOGRAPHICS_SQL})"
_LATEST_DETAILS = f"latest_patient_details AS ({LATEST_PATIENT_DETAILS_SQL})"

INSURANCE_RECALL_COUNTS_SQL = f"""WITH {_RISK}, {RECALL_STATUS_CTE}, {_LATEST_DEMO}
SELECT CASE WHEN l.patient_id IS NOT NULL THEN {_insurance('l.insurance_type')} END AS insurance,
       r.recall_status, count(*) AS patient_count
FROM recall_status_by_patient r LEFT JOIN latest_demographics l ON r.patient_id = l.patient_id
GROUP BY 1, 2"""

RECALL_BY_LANGUAGE_SQL = f"""WITH {_RISK}, {RECALL_STATUS_CTE}, {SILVER_DEMOGRAPHICS_CTE}
SELECT g.primary_language, r.recall_status, count(DISTINCT r.patient_id) AS patient_count
FROM recall_status_by_patient r LEFT JOIN silver_demographics g ON r.patient_id = g.Patient_ID
GROUP BY 1, 2"""

PATIENT_RECALL_LIST_SQL = f"""WITH {_RISK}, {RECALL_STATUS_CTE}, {_LATEST_DETAILS}
SELECT r.patient_id, l.title, l.first_name, l.surname, l.mobile AS mobile_phone,
       {_phone('l.home_phone')} AS home_phone, {_phone('l.work_phone')} AS work_phone, {_suburb('l.address')} AS suburb,
       (l.mobile IS NOT NULL OR {_phone('l.home_phone')} IS NOT NULL OR {_phone('l.work_phone')} IS NOT NULL) AS has_phone
FROM recall_status_by_patient r LEFT JOIN latest_patient_details l ON r.patient_id = l.patient_id
WHERE r.recall_status = 'Urgent'"""

PATIENT_SUMMARY_SQL = f"""WITH {_RISK}, {RECALL_STATUS_CTE}, {_LATEST_DETAILS}, {_LATEST_DEMO}, {SILVER_DETECTIONS_CTE}
SELECT d.patient_id, {_age_band(_age(_dob('d.date_of_birth')))} AS age_group, {_suburb('d.address')} AS suburb,
       CASE WHEN g.patient_id IS NOT NULL THEN {_income_band('g.annual_income_aud')} END AS income_group,
       CASE WHEN g.primary_language = 'Other' THEN 'English' ELSE g.primary_language END AS primary_language,
       (SELECT max(f.risk_factor_count) FROM silver_risk_factors f WHERE f.id = d.patient_id) AS risk_factor_count,
       r.recall_status,
       (SELECT count(*) FROM silver_detections x WHERE x.patient_id = d.patient_id) AS detection_rows
FROM latest_patient_details d
LEFT JOIN latest_demographics g ON d.patient_id = g.patient_id
LEFT JOIN recall_status_by_patient r ON d.patient_id = r.patient_id"""

SILVER_RISK_FACTORS_SQL = (
    f"WITH {SILVER_RISK_FACTORS_CTE}\nSELECT id, Age, gender, " + ", ".join(FACTORS)
    + ", CAST(risk_factor_count AS INTEGER) AS risk_factor_count, {"
    + ", ".join(f"'{f}': {f}" for f in FACTORS)
    + "} AS risk_profile, DATE '2025-06-01' AS dataset_snapshot_date, 'Prod' AS Current_Environment "
    "FROM silver_risk_factors"
)

GOLD_DETECTION_METRICS_SQL = f"""WITH {SILVER_DETECTIONS_CTE}
SELECT patient_id, detection_date, detection_method, cancer_type, cancer_probability,
       {{'stage_at_detection': stage_at_detection, 'stage_int': stage_int, 'detection_type': detection_type}} AS detection_details,
       DATE '2025-06-01' AS dataset_snapshot_date, 'Prod' AS current_environment
FROM silver_detections"""

GOLD_PATIENT_PROFILE_SQL = f"""WITH {SILVER_DETAILS_CTE}, {SILVER_DEMOGRAPHICS_CTE}
SELECT d.Patient_ID, {{'Title': d.title, 'First_Name': d.first_name, 'Surname': d.surname}} AS Patient_Name,
       {{'Address': d.address, 'Suburb': d.Suburb}} AS Patient_Address, d.DOB, d.Mobile_Phone, d.Home_Phone,
       d.Work_Phone, d.Age, d.Age_Group, g.gender AS Gender, g.marital_status AS Marital_Status,
       g.employment_status AS Employment_Status, g.education_level AS Education_Level, g.ethnicity AS Ethnicity,
       CASE WHEN g.Patient_ID IS NOT NULL THEN
         {{'income': CAST({_num('g.income')} AS FLOAT), 'income_group': g.income_group, 'insurance': g.insurance}} END AS Income_Profile,
       CASE WHEN g.Patient_ID IS NOT NULL THEN
         {{'education': g.education_level, 'employment': g.employment_status, 'income': CAST({_num('g.income')} AS FLOAT), 'income_group': g.income_group}} END AS Socioeconomic_Info,
       DATE '2025-06-01' AS dataset_snapshot_date, 'Prod' AS Current_Environment
FROM silver_details d LEFT JOIN silver_demographics g ON d.Patient_ID = g.Patient_ID"""

GOLD_RISK_PROFILE_SQL = (
    f"WITH {SILVER_RISK_FACTORS_CTE}, {SILVER_RISK_SCORES_CTE}\n"
    "SELECT f.id AS patient_id, f.Age AS age, f.gender, " + ", ".join(f"f.{x}" for x in FACTORS)
    + ", CAST(f.risk_factor_count AS INTEGER) AS risk_factor_count, {"
    + ", ".join(f"'{x}': f.{x}" for x in FACTORS) + "} AS risk_profile, "
    + ", ".join(f"s.{x}" for x in SCORES) + ", s.total_risk_score, " + ", ".join(f"s.{c}" for c in CANCERS)
    + ", s.avg_cancer_probability, s.max_cancer_probability, s.cancer_risk_group, "
    "s.risk_group AS score_based_risk_group, DATE '2025-06-01' AS dataset_snapshot_date, "
    "'Prod' AS current_environment\nFROM silver_risk_factors f LEFT JOIN silver_risk_scores s ON f.id = s.id"
)

URGENT_WITHOUT_DETECTION_SQL = f"""WITH {_RISK}, {RECALL_STATUS_CTE}, {_LATEST_DETAILS}, {SILVER_DETECTIONS_CTE}
SELECT r.patient_id, r.max_cancer_probability, r.total_risk_score, {_suburb('l.address')} AS suburb, l.mobile AS mobile_phone
FROM recall_status_by_patient r LEFT JOIN latest_patient_details l ON r.patient_id = l.patient_id
WHERE r.recall_status = 'Urgent'
  AND NOT EXISTS (SELECT 1 FROM silver_detections x WHERE x.patient_id = r.patient_id)"""

DETECTION_RATE_BY_LIKELIHOOD_TIER_SQL = f"""WITH {_RISK}, {SILVER_DETECTIONS_CTE},
tiers AS (SELECT DISTINCT patient_id, cancer_risk_group FROM gold_risk_profile WHERE patient_id IS NOT NULL),
hits AS (SELECT DISTINCT patient_id FROM silver_detections WHERE patient_id IS NOT NULL)
SELECT t.cancer_risk_group, count(*) AS patients, count(h.patient_id) AS detected_patients,
       {_round('100.0 * count(h.patient_id) / count(*)')} AS detection_rate_percent
FROM tiers t LEFT JOIN hits h ON t.patient_id = h.patient_id GROUP BY t.cancer_risk_group"""

LOAD_MODE_DISPATCH_SQL = """SELECT run_id, requested_at,
       CASE WHEN lower(job_type) = 'prime' THEN 'full' ELSE 'incremental' END AS mode
FROM load_requests"""

BRONZE_DETAILS_SQL = "SELECT id, first_name, surname, title, date_of_birth, address, mobile, home_phone, work_phone FROM patient_details"
BRONZE_DEMOGRAPHICS_SQL = "SELECT id, " + ", ".join(DEMOGRAPHIC_PAYLOAD) + " FROM patient_demographics"
BRONZE_RISK_FACTORS_SQL = "SELECT id, " + ", ".join(FACTORS) + ", age, gender FROM patient_cancer_risk"
BRONZE_DETECTIONS_SQL = (
    "SELECT patient_id, detection_date, detection_method, stage_at_detection, cancer_type, cancer_probability "
    "FROM patient_cancer_detection"
)
BRONZE_RISK_SCORES_SQL = (
    "SELECT id, age, gender, " + ", ".join(SCORES) + ", total_risk_score, " + _SCALED + " FROM patient_risk_scores"
)

# Query name -> reference SQL.
REFERENCE_SQL = {
    "bronze_details": BRONZE_DETAILS_SQL,
    "bronze_demographics": BRONZE_DEMOGRAPHICS_SQL,
    "bronze_risk_factors": BRONZE_RISK_FACTORS_SQL,
    "bronze_detections": BRONZE_DETECTIONS_SQL,
    "bronze_risk_scores": BRONZE_RISK_SCORES_SQL,
    "silver_details": SILVER_DETAILS_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_detections": SILVER_DETECTIONS_SQL,
    "silver_risk_scores": SILVER_RISK_SCORES_SQL,
    "gold_age_group_detection_rate": GOLD_AGE_GROUP_DETECTION_RATE_SQL,
    "gold_risk_vs_detection": GOLD_RISK_VS_DETECTION_SQL,
    "gold_suburb_summary": GOLD_SUBURB_SUMMARY_SQL,
    "gold_insurance_income_summary": GOLD_INSURANCE_INCOME_SUMMARY_SQL,
    "recall_counts": RECALL_COUNTS_SQL,
    "recall_status_by_patient": RECALL_STATUS_BY_PATIENT_SQL,
    "risk_segmentation": RISK_SEGMENTATION_SQL,
    "cancer_likelihood_distribution": CANCER_LIKELIHOOD_DISTRIBUTION_SQL,
    "detection_mix_by_type": DETECTION_MIX_BY_TYPE_SQL,
    "stage_by_detection_type": STAGE_BY_DETECTION_TYPE_SQL,
    "detection_stage_trend": DETECTION_STAGE_TREND_SQL,
    "first_detection_per_patient": FIRST_DETECTION_PER_PATIENT_SQL,
    "top_detection_patients": TOP_DETECTION_PATIENTS_SQL,
    "orphan_detections": ORPHAN_DETECTIONS_SQL,
    "detection_reporting_lag": DETECTION_REPORTING_LAG_SQL,
    "age_band_risk_matrix": AGE_BAND_RISK_MATRIX_SQL,
    "demographics_summary": DEMOGRAPHICS_SUMMARY_SQL,
    "suburb_detection_rate": SUBURB_DETECTION_RATE_SQL,
    "risk_factor_prevalence": RISK_FACTOR_PREVALENCE_SQL,
    "latest_patient_details": LATEST_PATIENT_DETAILS_SQL,
    "latest_demographics": LATEST_DEMOGRAPHICS_SQL,
    "distinct_detection_events": DISTINCT_DETECTION_EVENTS_SQL,
    "quarantine_invalid_keys": QUARANTINE_INVALID_KEYS_SQL,
    "landing_file_audit": LANDING_FILE_AUDIT_SQL,
    "quality_expectations": QUALITY_EXPECTATIONS_SQL,
    "insurance_recall_counts": INSURANCE_RECALL_COUNTS_SQL,
    "recall_by_language": RECALL_BY_LANGUAGE_SQL,
    "patient_recall_list": PATIENT_RECALL_LIST_SQL,
    "patient_summary": PATIENT_SUMMARY_SQL,
    "load_mode_dispatch": LOAD_MODE_DISPATCH_SQL,
    "urgent_without_detection": URGENT_WITHOUT_DETECTION_SQL,
    "silver_risk_factors": SILVER_RISK_FACTORS_SQL,
    "gold_detection_metrics": GOLD_DETECTION_METRICS_SQL,
    "gold_patient_profile": GOLD_PATIENT_PROFILE_SQL,
    "gold_risk_profile": GOLD_RISK_PROFILE_SQL,
    "detection_rate_by_likelihood_tier": DETECTION_RATE_BY_LIKELIHOOD_TIER_SQL,
}


def reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
