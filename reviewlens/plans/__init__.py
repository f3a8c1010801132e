"""Composite jobs: reports, the scale sweep, exports and the whole batch run."""
