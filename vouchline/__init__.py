"""Spark jobs, streams and reports that run a driver referral program.

Column names follow the program's vocabulary: the *godfather* is the referrer, the *applicant* the referred driver,
a *journey* a trip, a *DO* (drop-off) a completed trip, the *dateline* the deadline and a *strange* trip a suspicious
one. A *leg* is one of the two payments that a successful referral earns.
"""

from vouchline.settings import Campaigns, Cohort, Run, Version
from vouchline.sources.tables import Tables, locations

__all__ = ["Campaigns", "Cohort", "Run", "Tables", "Version", "locations"]
