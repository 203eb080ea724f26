"""Default airports, routes and trips reported on by the long-running jobs."""

from datetime import date

ORIGINS = ("SRQ", "CMH", "JFK", "SEA", "BOS")

# (origin, dest)
ROUTES = (("LGA", "BOS"), ("BOS", "LGA"), ("OKC", "DFW"), ("MSP", "ATL"))

# (origin, via, dest, date of the first leg)
TRIPS = (
    ("BOS", "ATL", "LAX", date(2008, 4, 3)),
    ("PHX", "JFK", "MSP", date(2008, 9, 7)),
    ("DFW", "STL", "ORD", date(2008, 1, 24)),
    ("LAX", "MIA", "LAX", date(2008, 5, 16)),
)
