"""Configuration for the phone-sensing mood study. Only jobs import it; operators take the values as arguments."""

from dayloom.spec import Measure

MOOD_VARIABLE = "mood"
MOOD = "average_mood"
MOOD_CLASS = "mood_class"

# Variables with this prefix hold app usage in seconds; durations under one second or over three hours are suspect.
APP_PREFIX = "appCat"
MIN_USAGE_SECONDS = 1.0
MAX_USAGE_SECONDS = 10800.0

# Daily measures: output column, log variable, daily aggregation, cap on the daily total, and composite feature.
MEASURES = (
    Measure("average_mood", ("mood",), "mean"),
    Measure("average_arousal", ("circumplex.arousal",), "mean"),
    Measure("average_valence", ("circumplex.valence",), "mean"),
    Measure("average_activity", ("activity",), "mean"),
    Measure("total_screen", ("screen",), "sum", 23000, "attr3"),
    Measure("total_sms", ("sms",), "sum"),
    Measure("total_calls", ("call",), "sum"),
    Measure("total_built_in", ("appCat.builtin",), "sum", 15000),
    Measure("total_communication", ("appCat.communication",), "sum", 13000, "attr3"),
    Measure("total_entertainment", ("appCat.entertainment",), "sum", 7000, "attr3"),
    Measure("total_finance", ("appCat.finance",), "sum", 500, "attr4"),
    Measure("total_game", ("appCat.game",), "sum", 3500, "attr1"),
    Measure("total_office", ("appCat.office",), "sum", 6000, "attr1"),
    Measure("total_other", ("appCat.other",), "sum", 1800),
    Measure("total_social", ("appCat.social",), "sum", 8000, "attr4"),
    Measure("total_travel", ("appCat.travel",), "sum", 2000, "attr2"),
    Measure("total_unknown", ("appCat.unknown",), "sum", 1000, "attr4"),
    Measure("total_utilities", ("appCat.utilities",), "sum", 1400, "attr2"),
    Measure("total_weather", ("appCat.weather",), "sum", 130, "attr4"),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
TOTALS = tuple(measure.name for measure in MEASURES if measure.rule == "sum")

# Upper bound of eight hours on any daily total, used where the per-measure caps above don't apply.
MAX_DAILY_USAGE_SECONDS = 28800.0

# Daily means that are imputed when missing. Mood is the target, so it is never imputed.
IMPUTED = ("average_arousal", "average_valence", "average_activity")

# Daily features, in model input order.
COMPOSITES = ("attr1", "attr2", "attr3", "attr4")
FEATURES = (*IMPUTED, "total_sms", "total_calls", "total_other", *COMPOSITES)

# Alternative grouping of the app usage totals, by app purpose.
THEMES = {
    "total_professional": ("total_office", "total_finance"),
    "total_recreation": ("total_game", "total_entertainment", "total_social"),
    "total_convenience": ("total_travel", "total_utilities", "total_weather"),
    "total_other": ("total_other", "total_unknown"),
}

# Lookback window: the number of preceding days used to predict a day's mood.
HISTORY_DAYS = 5

# Bin edges for the five mood classes, and quantiles for deriving edges from the data instead.
CLASS_EDGES = (3.0, 6.45, 6.9, 7.1, 7.59, 9.333333333333334)
CLASS_QUANTILES = (0.0, 0.1, 0.2, 0.3, 0.4, 0.55, 0.6, 0.7, 0.8, 0.9, 1.0)
N_CLASSES = len(CLASS_EDGES) - 1

# A mood prediction with an absolute error below this counts as a near miss.
ERROR_TOLERANCE = 0.1

# Fraction of examples held out for testing, with five days of history and with one day respectively.
TEST_FRACTION = 0.25
ONE_DAY_TEST_FRACTION = 0.2
