"""Ledger analytics on Spark.

Turns blockchain transfer logs into per-address holdings: native coin balances,
fungible token balances and NFT ownership. Each ledger can be rebuilt as of a
cutoff, rolled forward over a time range or day by day, maintained from a stream
of arriving files, and combined into one portfolio table. Amounts are 256-bit
integers and stay exact throughout.

Every job is a DataFrame plan: scans with pushed-down filters, semi joins on the
contract dimension, partial aggregation and one shuffle per reduction. No row is
evaluated in Python on the hot path.
"""

__version__ = "0.1.0"
