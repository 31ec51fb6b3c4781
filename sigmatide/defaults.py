"""Default analysis settings. Operators and jobs expose the commonly tuned ones as parameters."""

# Crypto markets trade 24/7, so a year has 365 trading days.
DAYS_PER_YEAR = 365
HOURS_PER_YEAR = 24 * DAYS_PER_YEAR

VOL_WINDOW = 30
FEATURE_WINDOWS = (5, 10, 20)
NUM_LAGS = 5

ANOMALY_THRESHOLD = 2.0
TAIL_QUANTILES = (0.05, 0.95)
NUM_TREES = 100

# Minimum sample count for a forecaster; 1 / HOLDOUT_PARTS of the samples are held out for testing.
MIN_SAMPLES = 50
HOLDOUT_PARTS = 5
NUM_FOLDS = 5
HORIZON = 5
MAX_HORIZON = 30

NUM_REGIME_STATES = 3
NUM_CLUSTERS = 3
NUM_NEIGHBOURS = 5
WARPING_BAND = 30
NUM_REPRESENTATIVES = 96

RISK_FREE_RATE = 0.02
SEED = 42

# Standard deviations and divisors below this are floating-point noise, e.g. the volatility of a stablecoin.
EPSILON = 1e-9
