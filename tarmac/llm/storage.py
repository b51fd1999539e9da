"""Cutting lineage with reliable checkpoints in the session's shared folder."""

from tarmac.plans.workspace import settled

__all__ = ["settled"]
