"""Reusable DataFrame operators; none of them knows about orders or customers."""
