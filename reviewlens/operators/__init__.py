"""DataFrame operators over raw and cleaned review tables."""
