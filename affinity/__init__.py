"""Item-to-item app affinity and campaign measurement on Spark.

From a log of which users ran which apps, the library scores every co-used pair
of game apps (damping very active users, favouring close usage times and
correcting for popularity), ranks each app's neighbours, turns the neighbours
of advertised apps into tiered audiences, and reports click-through and
conversion rates for all traffic and for each audience.

Every operator is a function from DataFrames to a lazy DataFrame built from
Spark's own expressions; nothing is collected on the driver.

Layout:

* ``affinity.sources``   - table binding, schema checks, sinks and streams
* ``affinity.functions`` - column expressions (weights, scores, rates)
* ``affinity.operators`` - the relational building blocks
* ``affinity.plans``     - whole queries over a folder of tables
* ``affinity.streaming`` - the same results kept current from streams
* ``affinity.jobs``      - ``spark-submit`` entry points
"""

from affinity.params import (
    AD_LOOKBACK_DAYS,
    AUDIENCE_TIERS,
    GAME_CATEGORY_PREFIX,
    INSTALL_LOOKBACK_DAYS,
    MAX_PAIRING_EVENTS,
    MIN_PAIRING_EVENTS,
    POPULARITY_MAX_EVENTS,
    SCORE_DIGITS,
)

__all__ = [
    "AD_LOOKBACK_DAYS",
    "AUDIENCE_TIERS",
    "GAME_CATEGORY_PREFIX",
    "INSTALL_LOOKBACK_DAYS",
    "MAX_PAIRING_EVENTS",
    "MIN_PAIRING_EVENTS",
    "POPULARITY_MAX_EVENTS",
    "SCORE_DIGITS",
]
