"""Model feature and label definitions. Saved models depend on the feature order."""

from chainring.functions.terrain import SHARE_COLUMNS

DURATION_FEATURES = (
    "distance_meters",
    "elevation_gain",
    "hour_of_day",
    "atl_start",
    "ctl_start",
    "watt_kg",
    "avg_temperature",
    *SHARE_COLUMNS,
)
DURATION_LABEL = "duration_seconds"

POWER_FEATURES = (
    "grade",
    "ascent_meters",
    "distance_meters",
    "atl_start",
    "ctl_start",
    "watt_kg",
    "temperature",
    "distance_diff",
    "grade_5s_avg",
    "grade_diff",
    "grade_30s_avg",
)
POWER_TARGET = "power_5s_avg"
POWER_COLUMNS = (*POWER_FEATURES, POWER_TARGET)
# Sensor readings used to derive the power model's features and target.
POWER_READINGS = ("distance", "altitude", "grade", "power", "temperature")

# Default, minimum and maximum number of samples in a power model's window.
WINDOW_LENGTH = 60
MIN_WINDOW_LENGTH = 10
MAX_WINDOW_LENGTH = 130

# The only tree-based duration model. All others are linear.
FOREST_MODEL_NAME = "RandomForest"
