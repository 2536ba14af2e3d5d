"""Sorted, projected, bucketed and partitioned table copies that act as database indexes."""
