"""Default query dates, fixed so that reruns are reproducible."""

from datetime import date

# The date of the load that the stored tables reflect.
LAST_LOAD = date(2020, 3, 20)
# The start of the reporting year. Its snapshot provides the opening balances of a resumed ledger,
# and models are evaluated on data from this date onward.
YEAR_START = date(2020, 1, 1)
# The holiday for which customers are directed to a branch on duty.
DUTY_DAY = date(2020, 4, 5)
# Run dates for replaying monthly sales refreshes.
MONTH_ENDS = (
    date(2020, 3, 31),
    date(2020, 4, 30),
    date(2020, 5, 31),
    date(2020, 6, 30),
)
