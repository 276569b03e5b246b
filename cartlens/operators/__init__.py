"""Distributed building blocks the plans share: ranking, percentiles, latest rows, reshaping."""
