"""General relational building blocks the named analyses are made of."""

from baristat.operators.change import period_change
from baristat.operators.ranking import rank_within
from baristat.operators.summarize import dated, summarize

__all__ = ["dated", "period_change", "rank_within", "summarize"]
