"""Date ranges and experiment arms for the autumn 2022 study."""

from datetime import date, datetime

from feedscope.functions.times import Period
from feedscope.operators.experiments.units import Pair

REPORT_DATE = date(2022, 11, 21)
LOAD_DATE = date(2022, 11, 20)
LAST_NIGHTLY_LOAD = datetime(2022, 11, 21, 3)
EVENING_CHECK_TIME = datetime(2022, 11, 21, 19, 20)
MIDNIGHT_CHECK_TIME = datetime(2022, 11, 11, 0, 5)
AUDIENCE_DROP_DATE = date(2022, 11, 14)
CHURN_WEEK_START = date(2022, 11, 14)
BACKFILL_PERIOD = Period(date(2022, 10, 3), date(2022, 11, 23))

# Incremental jobs run on these dates, followed by a final run for the remaining data.
INCREMENTAL_RUN_DATES = (date(2022, 11, 1), date(2022, 11, 15))

ARMS = (0, 1, 2, 3, 4)
PRE_EXPERIMENT_WEEK = Period(date(2022, 10, 26), date(2022, 11, 1))
EXPERIMENT_WEEK = Period(date(2022, 11, 2), date(2022, 11, 8))

# Arms 2 and 3 each tested a new ranking algorithm. The week before, they ran an A/A test to validate the split.
NEW_RANKING_PAIR = Pair(control=1, treat=2)
RANKING_PAIRS = (Pair(control=0, treat=3), NEW_RANKING_PAIR)
AA_TEST_PAIR = Pair(control=2, treat=3)
