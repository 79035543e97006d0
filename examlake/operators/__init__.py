"""Reusable table operators: grouping, ranking, distributions, sketches, sampling."""
