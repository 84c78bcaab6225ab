"""Jobs: each module holds DataFrame-to-DataFrame building blocks and the (spark, data_dir) entry points.

native, tokens, nfts: the three ledgers (rebuild, update, staging, publishing).
portfolio: holdings of every address and address lookups. history: daily closing
states and resumable catch-up. analytics, quality, custody, approx: reports.
"""
