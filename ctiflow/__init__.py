"""ctiflow: threat-intelligence analytics on Spark.

Landed collector responses (RSS feeds, CVE API pages, HTML file listings,
domain-reputation lookups and certificate-transparency searches) are
normalized into one observation model, tagged, de-duplicated with
first-write-wins, stored incrementally and exposed as a star schema with
trend, profile and data-quality reports.  Everything is expressed with
DataFrames and built-in column functions so Catalyst plans it; the only
Python that runs on executors is the HTML listing extractor.
"""

__version__ = "0.1.0"
