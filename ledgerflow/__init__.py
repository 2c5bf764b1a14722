"""ledgerflow: a Spark batch and streaming pipeline that turns raw sales feeds into audited financial tables.

Raw CSV text from each business unit is cast leniently, passed through a
rule-based quality gate that sends bad rows to a quarantine, stored as
month-partitioned silver Parquet per source, consolidated into a gold detail
table and summarised into commission, P&L, daily and product reports.
"""

__version__ = "0.1.0"
