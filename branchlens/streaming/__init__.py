"""Structured Streaming jobs that process new source files incrementally.

Each run processes the files that arrived since the previous run and returns the job's saved table. To resume, pass the
same ``output`` folder and options. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep it running.

Trades can be booked months late and none may be dropped, so no job sets a watermark. State bounded by branches and
days is kept in Spark's state store. Per-order and per-client state is kept in a bucketed saved table.
"""

from branchlens.streaming.changes import (
    stream_kyc_edit_sessions,
    stream_kyc_latest_change,
)
from branchlens.streaming.orders import stream_order_state, stream_overdue_reviews
from branchlens.streaming.trades import (
    stream_branch_daily_totals,
    stream_direct_sample,
    stream_supervision_alerts,
)

__all__ = [
    "stream_branch_daily_totals",
    "stream_direct_sample",
    "stream_kyc_edit_sessions",
    "stream_kyc_latest_change",
    "stream_order_state",
    "stream_overdue_reviews",
    "stream_supervision_alerts",
]
