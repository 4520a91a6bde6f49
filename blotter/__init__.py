"""blotter: Spark jobs over city police incident reports.

The package reads the two report exports (Parquet, headed CSV or raw CSV feed
lines), cleans and deduplicates them, enriches them from lookup tables
(geocoding, ZIP incomes, police stations) and answers reporting questions:
busiest months, day-part mixes, descent breakdowns in rich and poor ZIP codes,
firearm incidents and their distance to the responsible station, and more.

Every job is a lazy DataFrame plan; nothing is collected to the driver except
scalars (row counts, bounds) and small lookup lists whose size is checked first.
"""

__version__ = "0.1.0"
