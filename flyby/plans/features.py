"""Column expressions for approach analytics: three numeric features and three physical rules."""

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, when

from flyby.functions.numeric import finite_or_null, finite_log10
from flyby.schemas import MISS_LUNAR, SIZE, SPEED

# Offset, in lunar distances, that keeps the logarithm defined for a miss distance of zero.
DISTANCE_OFFSET = 0.1

# Physical threshold rules, in reporting order.
RULES = {
    "very_large": f"{SIZE} > 1000",
    "very_close": f"{MISS_LUNAR} < 1",
    "very_fast": f"{SPEED} > 120000",
}


def feature_columns() -> dict[str, Column]:
    """Return the features, null where not finite. Size and distance span orders of magnitude, so they are log-scaled."""
    return {
        "log_size": finite_log10(col(SIZE)),
        "log_distance": finite_log10(col(MISS_LUNAR) + DISTANCE_OFFSET),
        "velocity": finite_or_null(col(SPEED)),
    }


def has_feature(name: str) -> Column:
    """Return a not-null predicate for the feature, using range checks that avoid the logarithm and allow pushdown."""
    measure, lower_bound = {
        "log_size": (SIZE, 0.0),
        "log_distance": (MISS_LUNAR, -DISTANCE_OFFSET),
        "velocity": (SPEED, -math.inf),
    }[name]
    return (col(measure) > lower_bound) & (col(measure) < math.inf)


def has_all_features() -> Column:
    return reduce(and_, map(has_feature, feature_columns()))


def fires_any_rule() -> Column:
    return reduce(or_, map(expr, RULES.values()))


def fired_rules() -> list[Column]:
    """Return one column per rule, holding the rule's name if it fires and null otherwise."""
    return [when(expr(condition), name) for name, condition in RULES.items()]


def rule_reasons() -> Column:
    """Return the ``rules`` column: comma-separated names of the rules that fire, or an empty string if none do."""
    return concat_ws(",", *fired_rules()).alias("rules")
