"""Feed specifications: landing headers, bronze column names and factor lists.

Each feed lands as a headered CSV file.  The full-load file of a feed is
``prime_<feed>_10k.csv``; later increments are ``<feed>_<yyyymmdd>_<nnn>.csv``.
Every landed column is text.  Bronze tables keep the text but use snake_case
names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# The fifteen yes/no risk factors, in feed order.
FACTORS = [
    "smoking",
    "alcohol_consumption",
    "family_history",
    "poor_diet",
    "obesity",
    "sedentary_lifestyle",
    "exposure_to_carcinogens",
    "chronic_inflammation",
    "hpv_infection",
    "sun_exposure",
    "air_pollution",
    "radiation_exposure",
    "chemical_exposure",
    "immunosuppression",
    "night_shift_work",
]

# One score column per factor, in the same order.
SCORES = [f"{factor}_score" for factor in FACTORS]

# The eight modelled cancer likelihoods, in feed order.
CANCERS = [
    "lung_cancer",
    "breast_cancer",
    "colon_cancer",
    "skin_cancer",
    "cervical_cancer",
    "prostate_cancer",
    "leukemia",
    "pancreatic_cancer",
]

# Landing metadata carried by the feed tables next to the landed text.
LANDING_FILE = "landing_file"
ARRIVED_AT = "arrived_at"
FULL_LOAD_PREFIX = "prime_"


@dataclass(frozen=True)
class Feed:
    """One landing feed: its table name, key column and header mapping."""

    name: str
    key: str
    header: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def landing_schema(self) -> StructType:
        """All-text schema named after the landed header, used to read CSV."""
        return StructType([StructField(h, StringType(), True) for h in self.header])

    @property
    def bronze_schema(self) -> StructType:
        """All-text schema under bronze names."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def full_load_file(self) -> str:
        return f"{FULL_LOAD_PREFIX}{self.name}_10k.csv"

    @property
    def increment_glob(self) -> str:
        return f"{self.name}_*"


DETAILS = Feed(
    name="patient_details",
    key="id",
    header=(
        "id", "First Name", "Surname", "Title", "Date of Birth", "Address",
        "Mobile", "Home Phone", "Work Phone",
    ),
    columns=(
        "id", "first_name", "surname", "title", "date_of_birth", "address",
        "mobile", "home_phone", "work_phone",
    ),
)

DEMOGRAPHICS = Feed(
    name="patient_demographics",
    key="id",
    header=(
        "id", "Gender", "Marital Status", "Employment Status", "Education Level",
        "Ethnicity", "Annual Income (AUD)", "Insurance Type", "Primary Language",
    ),
    columns=(
        "id", "gender", "marital_status", "employment_status", "education_level",
        "ethnicity", "annual_income_aud", "insurance_type", "primary_language",
    ),
)

RISK_FACTORS = Feed(
    name="patient_cancer_risk",
    key="id",
    header=("id", *FACTORS, "age", "gender"),
    columns=("id", *FACTORS, "age", "gender"),
)

DETECTIONS = Feed(
    name="patient_cancer_detection",
    key="patient_id",
    header=(
        "Patient ID", "Detection Date", "Detection Method", "Stage at Detection",
        "Cancer Type", "Cancer Probability",
    ),
    columns=(
        "patient_id", "detection_date", "detection_method", "stage_at_detection",
        "cancer_type", "cancer_probability",
    ),
)

RISK_SCORES = Feed(
    name="patient_risk_scores",
    key="id",
    header=("id", "age", "gender", *SCORES, "total_risk_score", *CANCERS),
    columns=("id", "age", "gender", *SCORES, "total_risk_score", *CANCERS),
)

FEEDS: dict[str, Feed] = {
    f.name: f for f in (DETAILS, DEMOGRAPHICS, RISK_FACTORS, DETECTIONS, RISK_SCORES)
}


class HeaderMismatchError(ValueError):
    """A landed file or table does not carry the feed's declared columns."""


def check_columns(df: DataFrame, feed: Feed, *, names: tuple[str, ...] | None = None) -> None:
    """Raise unless ``df`` starts with exactly the feed's columns, in order.

    Binding by name guards against a producer that reorders columns: reading
    such a file by position would silently swap values between columns.
    """
    expected = list(names or feed.columns)
    actual = [c for c in df.columns if c not in (LANDING_FILE, ARRIVED_AT)]
    if [a.lower() for a in actual] != [e.lower() for e in expected]:
        raise HeaderMismatchError(
            f"{feed.name}: expected columns {expected}, found {actual}"
        )
