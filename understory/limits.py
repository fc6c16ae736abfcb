"""Size thresholds at which operators switch from a small-data plan to a distributed one.

Both plans return the same rows. A model above the broadcast threshold remains a DataFrame, and the
few operators that require in-memory ``Centers`` reject it with an explicit error. Operators read
the thresholds at call time, so deployments and tests can override them.
"""

# A join side is broadcast only if it has at most this many rows and this many coordinates.
BROADCAST_ROWS = 100_000
MAX_BROADCAST_VALUES = 4_000_000

# A model with at most this many coordinates is inlined into the query. Larger expressions would
# make the generated method too long for the JVM's JIT compiler.
INLINE_VALUES = 128

# A group runs in a single task if it fits the table's rows per core, clamped to these limits.
MIN_TASK_ROWS = 32_768
MAX_TASK_ROWS = 262_144
MAX_TASK_VALUES = 8_000_000

# Partial results from tasks are merged centrally only if they total at most this many rows.
MERGED_ROWS = 10_000_000

# Number of rows in the first batch searched for canopy leaders.
FIRST_WAVE_ROWS = 8_192

# Minimum rows per spatial tile, and maximum coordinates in the sample used to build the tiles.
MIN_TILE_ROWS = 4_096
TILE_SAMPLE_VALUES = 32_000_000

# A join key with about this many rows is treated as skewed and spread over several tasks.
HOT_KEY_ROWS = 10_000
