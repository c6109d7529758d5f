"""campusflow: a Spark warehouse for an online-learning site.

Raw click logs and database change feeds become typed facts, keyed
dimension tables, tumbling event-time summaries and per-day reports, in
batch and on Structured Streaming.  Every operator is a function from
DataFrames to a DataFrame; ``campusflow.plans.queries`` names the ready-made
jobs over a folder of input tables.
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Python UDFs and stateful functions of this package travel to the workers with
# their code, so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
