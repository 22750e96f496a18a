"""Column roles of the daily observation feed and fixed model settings.

Operators take column lists as arguments; the jobs pass these defaults.
"""

from __future__ import annotations

# The sixteen numeric readings, sent as text, in feed order.
READINGS = (
    "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine",
    "WindGustSpeed", "WindSpeed9am", "WindSpeed3pm",
    "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm",
    "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm",
)

# Numeric model inputs: the readings plus the unexplained PXW index.
NUMERIC_FEATURES = READINGS + ("PXW",)

# Categorical model inputs, indexed by training frequency.
CATEGORICALS = ("WindGustDir", "WindDir9am", "WindDir3pm", "RainToday")

# The 21 features in vector order: category indexes first, then numerics.
FEATURES = CATEGORICALS + NUMERIC_FEATURES

LABEL_SOURCE = "RainTomorrow"
TARGET = "target"
UNKNOWN = "unknown"

# Class order of the label: index 0 is "No", index 1 is "Yes".
CLASSES = ("No", "Yes")
POSITIVE = "Yes"
NEGATIVE = "No"

# Feed columns in table order: key, place, readings, categories, label, extras.
OBSERVATION_COLUMNS = (
    "station_id", "Date", "received_at", "Location", *READINGS,
    *CATEGORICALS, "RainTomorrow", "RISK_MM", "PXW", "source_file", "remarks",
)

# Row identity in the raw feed and in the current (latest arrival) table.
ROW_KEY = ("station_id", "Date", "received_at")
DAY_KEY = ("station_id", "Date")

# Columns the model must never see.
NOT_FEATURES = ("RISK_MM", "Date", "Location", "source_file", "remarks")

# Hash split: salt, bucket count and training buckets (80%).
SPLIT_SEED = 42
SPLIT_BUCKETS = 10000
SPLIT_TRAIN_BUCKETS = 8000

# Closed plausible ranges per reading, used to flag implausible values.
PLAUSIBLE_RANGES = {
    "MinTemp": (-30.0, 55.0), "MaxTemp": (-30.0, 55.0),
    "Temp9am": (-30.0, 55.0), "Temp3pm": (-30.0, 55.0),
    "Rainfall": (0.0, 500.0), "Evaporation": (0.0, 500.0),
    "Sunshine": (0.0, 15.0),
    "WindGustSpeed": (0.0, 200.0), "WindSpeed9am": (0.0, 200.0), "WindSpeed3pm": (0.0, 200.0),
    "Humidity9am": (0.0, 100.0), "Humidity3pm": (0.0, 100.0),
    "Pressure9am": (900.0, 1080.0), "Pressure3pm": (900.0, 1080.0),
    "Cloud9am": (0.0, 8.0), "Cloud3pm": (0.0, 8.0),
}

# Header of the daily CSV export files, 25 fields in file order.
CSV_HEADER = (
    "Date", "Location", "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine",
    "WindGustDir", "WindGustSpeed", "WindDir9am", "WindDir3pm", "WindSpeed9am",
    "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm",
    "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm", "RainToday", "RISK_MM",
    "RainTomorrow", "PXW",
)

# Rain-today threshold in mm: a day is rainy when Rainfall exceeds it.
RAIN_DAY_MM = 1.0

# Hours after the start of Date beyond which an arrival counts as late.
LATE_AFTER_HOURS = 48
