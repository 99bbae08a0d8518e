"""Groups of column names shared across jobs."""

# A patient-clinic pair, the unit counted in the average bill's denominator. Null ids count as values.
PATIENT_CLINIC_KEYS = ("patient_id", "clinic_id")

# Cost measures: gross, net of the deductible, after expert review, and after both.
MEASURE_COLUMNS = ("loss", "loss_fr", "loss_exp", "loss_fr_exp")

# Dashboard filter dimensions. Plans exclude the patient dimensions.
PLAN_DIMENSIONS = ("service_type_id", "region", "holding_size", "price_category")
PATIENT_DIMENSIONS = ("age_band", "priority")
SLICE_DIMENSIONS = PLAN_DIMENSIONS + PATIENT_DIMENSIONS

# The planning grain, and the display labels of a segment.
SEGMENT_KEYS = (
    "service_type_id",
    "region",
    "holding_size",
    "clinic_id",
    "price_category",
)
SEGMENT_LABELS = ("service_type", "clinic_title")

# Plans count each pair once per segment.
PATIENT_SEGMENT_KEYS = ("patient_id", *SEGMENT_KEYS)
