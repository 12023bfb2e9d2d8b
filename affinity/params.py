"""Default parameters of the scoring and the campaign reports.

These values define the results, so every operator takes them as keyword
arguments with these defaults.
"""

# Category filter: game categories start with this exact, case-sensitive text.
GAME_CATEGORY_PREFIX = "game_"

# Pairing eligibility: a user pairs only with MIN..MAX game rows (inclusive),
# counted before null items or times are dropped.
MIN_PAIRING_EVENTS = 2
MAX_PAIRING_EVENTS = 49

# Popularity leaves out the rows of users with more game rows than this.
POPULARITY_MAX_EVENTS = 50

# Neighbour ranks are ordered on the score rounded to this many decimals.
SCORE_DIGITS = 6

# Audience tiers: users who installed a neighbour ranked 1..K of an offer.
AUDIENCE_TIERS = (20, 40, 100, 200)

# Report windows before the report date: ad events and merged installs.
AD_LOOKBACK_DAYS = 3
INSTALL_LOOKBACK_DAYS = 30

# Users holding more than this share of all game rows are split off before
# the shuffle by user. They can never pair (they exceed MAX_PAIRING_EVENTS)
# and never count toward popularity, and there are at most 1 / HOT_USER_SHARE
# of them, so the list of them is small enough to broadcast.
HOT_USER_SHARE = 1e-6

# Keys holding more than this share of a table's rows are joined through a broadcast.
HOT_KEY_SHARE = 1e-4

# Report date of the campaign reports: ad events and installs are counted in
# windows that end just before it.
REPORT_DATE = "2026-12-01 00:00:00"

# The week before the report date is held back to test what came before it.
CUT_DATE = "2026-11-24 00:00:00"

# A side of a join is broadcast only when a bound on its row count, derived
# from its construction, is at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000
