"""Graph analysis of client links and the branch hierarchy."""

from branchlens.plans.networks.ancestry import branch_ancestry
from branchlens.plans.networks.links import advisor_link_distance, linked_client_groups

__all__ = ["advisor_link_distance", "branch_ancestry", "linked_client_groups"]
