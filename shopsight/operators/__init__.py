"""Distributed building blocks the analyses share: exact global ranking and
tiles, exact percentiles, latest-row selection and connected components."""
