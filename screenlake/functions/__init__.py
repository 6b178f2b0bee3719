"""Column rules: parsing, banding, recoding and tiering expressions."""

from screenlake.functions.rules import (
    age_band,
    age_years,
    detection_type,
    extract_suburb,
    flag_readable,
    flag_to_int,
    income_band,
    insurance_class,
    parse_birth_date,
    parse_detection_date,
    percent,
    probability_tier,
    recode_language,
    round_float,
    row_max,
    row_mean,
    scale_probability,
    score_tier,
    stage_ordinal,
    to_int,
    to_num,
    validate_phone,
)

__all__ = [
    "age_band", "age_years", "detection_type", "extract_suburb", "flag_readable",
    "flag_to_int", "income_band", "insurance_class", "parse_birth_date",
    "parse_detection_date", "percent", "probability_tier", "recode_language",
    "round_float", "row_max", "row_mean", "scale_probability", "score_tier",
    "stage_ordinal", "to_int", "to_num", "validate_phone",
]
