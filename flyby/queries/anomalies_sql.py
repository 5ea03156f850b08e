"""DuckDB reference SQL for the queries in :mod:`flyby.queries.anomalies` that do not use the isolation forest."""

from flyby.queries.common_sql import RULES, with_features


def _z_score(feature: str) -> str:
    return f"""if(min({feature}) OVER () = max({feature}) OVER (), 0,
        ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER ())"""


RULE_REASONS = f"SELECT record_id, neo_id, {RULES} AS rules FROM staged_approaches"

STANDARDIZE_FEATURES = f"""
SELECT record_id, {_z_score("log_size")} AS z_size, {_z_score("log_distance")} AS z_distance,
    {_z_score("velocity")} AS z_velocity
FROM {with_features("staged_approaches")} WHERE log_size + log_distance + velocity IS NOT NULL"""
