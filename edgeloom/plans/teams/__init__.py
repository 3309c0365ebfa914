"""Queries over the team graph: players and teammates."""
