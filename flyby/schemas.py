"""Column names and types for close approach records."""

SIZE = "est_diameter_mean_m"
SPEED = "relative_velocity_kmh"
MISS_KM = "miss_distance_km"
MISS_LUNAR = "miss_distance_lunar"
MAGNITUDE = "absolute_magnitude_h"
HAZARD = "is_potentially_hazardous"
SENTRY = "is_sentry_object"
DAY = "close_approach_date"

APPROACH_TYPES = {
    "neo_id": "string",
    "neo_reference_id": "string",
    "name": "string",
    "nasa_jpl_url": "string",
    MAGNITUDE: "double",
    "est_diameter_min_m": "double",
    "est_diameter_max_m": "double",
    SIZE: "double",
    HAZARD: "boolean",
    SENTRY: "boolean",
    DAY: "date",
    "approach_datetime": "string",
    SPEED: "double",
    "relative_velocity_kps": "double",
    MISS_KM: "double",
    MISS_LUNAR: "double",
    "miss_distance_au": "double",
    "orbiting_body": "string",
}
APPROACH_COLUMNS = tuple(APPROACH_TYPES)
APPROACH_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in APPROACH_TYPES.items())

# Natural key of an approach. Comparison is null-safe, and strings must match exactly.
APPROACH_KEY = ("neo_id", "approach_datetime", MISS_KM)

# Sort order for assigning approach IDs, also used as the tiebreaker in every ranking.
APPROACH_ORDER = (DAY, MISS_KM, "record_id")

# Measures covered by data profiles and rank tests.
KEY_MEASURES = (SIZE, SPEED, MISS_KM, MISS_LUNAR, MAGNITUDE)
