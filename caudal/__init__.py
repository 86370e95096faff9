"""caudal: Spark jobs that turn raw banking transaction data into trusted tables.

The library is organised by what each layer does:

* ``caudal.functions``  column expressions (text cleaning, time parsing, keys, masking)
* ``caudal.sources``    readers, writers, catalog registration and lake layout
* ``caudal.operators``  DataFrame -> DataFrame transformations (profiling, quality,
                        integration, change handling, marts, privacy, features, graphs)
* ``caudal.plans``      end-to-end jobs that wire sources, operators and sinks
* ``caudal.streaming``  Structured Streaming versions of the incremental jobs
"""

from caudal.session import build_session

__all__ = ["build_session"]
