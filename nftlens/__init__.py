"""nftlens: NFT market analytics as Spark DataFrame jobs.

Raw trade-feed responses and paged wallet/contract listings land as tables;
the operators in this package turn them into typed trades, wash-trade pairs
and a blacklist, daily whale rankings, holdings snapshots and a credit
ledger. Every operator is a lazy ``DataFrame -> DataFrame`` function so that
Catalyst plans a whole job at once; only the ``plans`` jobs and the
``sources.sinks`` helpers write.
"""

__version__ = "0.1.0"
