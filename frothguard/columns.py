"""Column names and roles of the flotation tables.

The raw export carries 23 numeric signals as text. The first 21 are process
inputs; iron_conc_pct is a second outcome and silica_conc_pct the target, so
neither is ever a model feature.
"""

# The 23 numeric signals of a raw reading, in export order.
SIGNALS = [
    "iron_feed_pct", "silica_feed_pct", "starch_flow", "amina_flow",
    "ore_pulp_flow", "ore_pulp_ph", "ore_pulp_density",
    "air_flow_c01", "air_flow_c02", "air_flow_c03", "air_flow_c04",
    "air_flow_c05", "air_flow_c06", "air_flow_c07",
    "level_c01", "level_c02", "level_c03", "level_c04",
    "level_c05", "level_c06", "level_c07",
    "iron_conc_pct", "silica_conc_pct",
]
OUTCOME = "iron_conc_pct"
TARGET = "silica_conc_pct"
INPUTS = [s for s in SIGNALS if s not in (OUTCOME, TARGET)]

SERIES = "circuit_id"
TIME = "date"
KEYS = [SERIES, TIME]
LABEL = "high_silica_risk"
RISK_LIMIT = 4.0

STD_SUFFIX = "__std"
STD_COLUMNS = [f"{s}{STD_SUFFIX}" for s in INPUTS]
CALENDAR = ["hour", "dayofweek", "day", "month"]
ROW_COUNT = "rows_per_timestamp"
ELAPSED = "elapsed_hours"

# Column order of the hourly modelling table.
MODELLING_COLUMNS = (
    KEYS + SIGNALS + STD_COLUMNS + [ROW_COUNT] + CALENDAR + [ELAPSED, LABEL]
)

# Model features: every modelling column except keys, both outcomes and the label.
FEATURES = [
    c for c in MODELLING_COLUMNS if c not in (SERIES, TIME, OUTCOME, TARGET, LABEL)
]

RAW_COLUMNS = [SERIES, TIME] + SIGNALS + ["batch_id", "ingested_at"]
