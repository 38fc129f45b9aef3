"""Jobs that fit models to the dealer's historical data."""

from branchlens.plans.models.anomalies import trade_anomaly_ranking
from branchlens.plans.models.escalation import escalation_model
from branchlens.plans.models.peers import rep_peer_groups

__all__ = ["escalation_model", "rep_peer_groups", "trade_anomaly_ranking"]
