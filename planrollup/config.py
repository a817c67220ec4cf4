"""Reporting period the packaged jobs run for unless told otherwise.

The reports are built for one plan year and one reporting date.  Results
change with the reporting date (run-rates, snapshot balances), so it is always
an explicit value rather than the clock: a rerun of the same inputs gives the
same report.
"""

from __future__ import annotations

import datetime as dt

#: Plan year of the published reports.
REPORT_YEAR = 2025
#: Reporting date: the monthly snapshot is the day before, 2025-06-15.
REPORT_AS_OF = dt.date(2025, 6, 16)
