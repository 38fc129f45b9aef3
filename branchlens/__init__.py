"""Branch compliance reviews for investment dealers, as Spark jobs."""

from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.policies import KycPolicy, Rule, SamplingPolicy
from branchlens.sources.saved import SavedTable
from branchlens.sources.tables import DealerTables

__all__ = [
    "DEFAULT_AS_OF",
    "DealerTables",
    "KycPolicy",
    "Period",
    "Rule",
    "SamplingPolicy",
    "SavedTable",
]
